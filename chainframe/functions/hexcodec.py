"""Hex, ABI-word, little-endian and base58 expressions, all evaluated in the JVM.

Functions ending in ``_sql`` return SQL expression text over other SQL
expressions, so that decoders can be generated from layouts.
"""

from __future__ import annotations

from . import wide

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"
# Bitcoin base58 alphabet, used for Solana addresses.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def body_sql(hex_sql: str) -> str:
    """Lower-case hex digits without the ``0x`` prefix."""
    return f"regexp_replace(lower({hex_sql}), '^0x', '')"


def is_hex_sql(hex_sql: str, ndigits: int | None = None, words: bool = False) -> str:
    """True when the text is ``0x`` plus hex digits (any case) of the given shape."""
    if ndigits is not None:
        pat = f"^0x[0-9a-fA-F]{{{ndigits}}}$"
    elif words:
        pat = "^0x([0-9a-fA-F]{64})*$"
    else:
        pat = "^0x([0-9a-fA-F]{2})*$"
    return f"coalesce({hex_sql} rlike '{pat}', false)"


def word_sql(body: str, index: int) -> str:
    """32-byte word ``index`` (0-based) of a hex body without prefix."""
    return f"substring({body}, {1 + 64 * index}, 64)"


def word_at_sql(body: str, index_sql: str) -> str:
    return f"substring({body}, 1 + 64 * ({index_sql}), 64)"


def address_of_word_sql(word: str) -> str:
    return f"concat('0x', lower(substring({word}, 25, 40)))"


def small_uint_of_word_sql(word: str) -> str:
    """Unsigned value of a word known to fit 64 bits, as base-10 text."""
    return f"conv(substring({word}, 49, 16), 16, 10)"


def small_int_of_word_sql(word: str) -> str:
    """Signed value (two's complement) of a sign-extended word fitting 64 bits."""
    return f"conv(substring({word}, 49, 16), 16, -10)"


def abi_value_sql(word: str, typ: str) -> str:
    """Base-10 / hex text of a static ABI value held in one 32-byte word."""
    if typ == "address":
        return address_of_word_sql(word)
    if typ == "bool":
        return f"if(trim(LEADING '0' FROM {word}) = '', 'false', 'true')"
    if typ.startswith("bytes") and typ != "bytes":
        n = int(typ[5:])
        return f"concat('0x', lower(substring({word}, 1, {2 * n})))"
    if typ.startswith("uint"):
        bits = int(typ[4:] or 256)
        if bits <= 64:
            return small_uint_of_word_sql(word)
        return wide.limbs_to_decimal_sql(wide.hex_to_limbs_sql(f"lower({word})"))
    if typ.startswith("int"):
        bits = int(typ[3:] or 256)
        if bits <= 64:
            return small_int_of_word_sql(word)
        return wide.limbs_to_decimal_sql(wide.signed_hex_to_limbs_sql(f"lower({word})"))
    raise ValueError(f"not a static ABI type: {typ}")


# Little-endian (Borsh) fields ---------------------------------------------------


def le_hex_sql(body: str, offset_sql: str, nbytes: int) -> str:
    """Big-endian hex of ``nbytes`` little-endian bytes at byte ``offset``."""
    parts = [f"substring({body}, 1 + 2 * ({offset_sql}) + {2 * k}, 2)" for k in reversed(range(nbytes))]
    return "concat(" + ", ".join(parts) + ")"


def le_uint_sql(body: str, offset_sql: str, nbytes: int) -> str:
    """Unsigned little-endian integer as base-10 text."""
    h = le_hex_sql(body, offset_sql, nbytes)
    if nbytes <= 8:
        return f"conv({h}, 16, 10)"
    return wide.limbs_to_decimal_sql(wide.hex_to_limbs_sql(h, 2 * nbytes))


def le_int_sql(body: str, offset_sql: str, nbytes: int) -> str:
    """Signed (two's complement) little-endian integer as base-10 text."""
    h = le_hex_sql(body, offset_sql, nbytes)
    if nbytes == 8:
        return f"conv({h}, 16, -10)"
    if nbytes < 8:
        full = 1 << (8 * nbytes)
        return (
            f"cast(cast(conv({h}, 16, 10) as bigint) - "
            f"if(cast(conv({h}, 16, 10) as bigint) >= {full // 2}L, {full}L, 0L) as string)"
        )
    return wide.limbs_to_decimal_sql(wide.signed_hex_to_limbs_sql(h, 2 * nbytes))


def base58_sql(hex32_sql: str) -> str:
    """Base58 text of 32 bytes given as 64 lower-case hex digits.

    The bytes are converted to limbs in base 58^5 with the same radix
    machinery as the exact decimals, each limb is spelled as five base58
    characters, and leading zero bytes become leading '1's.
    """
    b = 58**5
    limbs = wide.hex_to_radix_limbs_sql(hex32_sql, 64, b, 9)
    alpha = BASE58_ALPHABET
    v = f"pmod(x + acc.c, {b}L)"
    chars = ", ".join(
        f"substring('{alpha}', cast((({v}) div {58 ** k}L) % 58L + 1 as int), 1)" for k in reversed(range(5))
    )
    step = f"named_struct('c', ((x + acc.c) - {v}) div {b}L, 's', concat({chars}, acc.s))"
    digits = f"aggregate({limbs}, named_struct('c', 0L, 's', ''), (acc, x) -> {step}, acc -> acc.s)"
    zeros = f"length(regexp_extract({hex32_sql}, '^((00)*)', 1)) div 2"
    return f"concat(repeat('1', {zeros}), regexp_replace({digits}, '^1+', ''))"
