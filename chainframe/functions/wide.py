"""Exact wide integers (up to 256 bits and beyond) as Spark column expressions.

Spark decimals stop at 38 digits, but EVM amounts are 256-bit words (78 digits)
and their sums grow further.  Values are therefore carried as arrays of
little-endian base-10^9 limbs (``array<bigint>``).  Limbs may be negative and
larger than the base while a value is being summed; ``limbs_to_decimal``
carries them once per output row and renders exact base-10 text.

Everything here builds SQL expression text evaluated inside the JVM, so
decoding and summing never leave whole-stage code generation for Python.

Capacity: a per-limb ``sum`` over canonical limbs (each < 10^9) stays exact for
up to about 9.2 billion rows per group, far above any single key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = 10**9
N_LIMBS = 9  # 9 limbs of 9 digits cover 10^81 > 2^256
PIECE_BITS = 28  # 7 hex digits per piece; piece * weight-limb stays below 2^63


def _radix_digits(value: int, base: int) -> list[int]:
    out = []
    while value:
        value, r = divmod(value, base)
        out.append(r)
    return out or [0]


def _hex_pieces(hex_sql: str, ndigits: int) -> list[str]:
    """SQL for the 28-bit pieces of a fixed-width hex string, least significant first."""
    pieces = []
    step = PIECE_BITS // 4
    i = 0
    while step * i < ndigits:
        end = ndigits - step * i  # 1-based inclusive end position
        start = max(1, end - step + 1)
        length = end - start + 1
        pieces.append(f"cast(conv(substring({hex_sql}, {start}, {length}), 16, 10) as bigint)")
        i += 1
    return pieces


def hex_to_radix_limbs_sql(hex_sql: str, ndigits: int, base: int, n_limbs: int) -> str:
    """Un-normalised limbs in ``base`` of a fixed-width unsigned hex string (no ``0x``).

    Each piece ``p_i`` of 28 bits has the weight ``2^(28 i)``; its base-``base``
    digits ``w_ij`` are constants, so limb ``j`` is the plain sum of ``p_i * w_ij``.
    """
    pieces = _hex_pieces(hex_sql, ndigits)
    limbs: list[list[str]] = [[] for _ in range(n_limbs)]
    for i, p in enumerate(pieces):
        for j, w in enumerate(_radix_digits(1 << (PIECE_BITS * i), base)):
            if w:
                if j >= n_limbs:
                    raise ValueError("too few limbs for this width")
                limbs[j].append(f"{p} * {w}" if w != 1 else p)
    return "array(" + ", ".join("(" + " + ".join(t) + ")" if t else "0L" for t in limbs) + ")"


def hex_to_limbs_sql(hex_sql: str, ndigits: int = 64) -> str:
    """Canonical limbs (each in [0, 10^9)) of an unsigned fixed-width hex string (no ``0x``).

    The raw piece-times-weight sums can reach 2.7e18 per limb, so they are
    carried once here; summing canonical limbs then stays exact for billions
    of rows.  Up to 256 bits the carry out of the ninth limb is zero.
    """
    if ndigits > 64:
        raise ValueError("at most 256 bits")
    raw = hex_to_radix_limbs_sql(hex_sql, ndigits, BASE, N_LIMBS)
    return f"slice({normalize_limbs_sql(raw)}, 1, {N_LIMBS})"


def signed_hex_to_limbs_sql(hex_sql: str, ndigits: int = 64) -> str:
    """Limbs of a two's-complement fixed-width hex string (no ``0x``).

    A negative word is ``-(~w + 1)``: complement the hex digits, add one to the
    lowest limb, and negate every limb.
    """
    pos = hex_to_limbs_sql(hex_sql, ndigits)
    comp_hex = f"translate(lower({hex_sql}), '0123456789abcdef', 'fedcba9876543210')"
    comp = hex_to_limbs_sql(comp_hex, ndigits)
    neg = f"transform({comp}, (x, j) -> 0L - x - if(j = 0, 1L, 0L))"
    return f"if(substring({hex_sql}, 1, 1) rlike '[89a-fA-F]', {neg}, {pos})"


def _floor_div(x: str, base: int) -> str:
    return f"(({x}) - pmod({x}, {base}L)) div {base}L"


def limbs_sign_carry_sql(limbs_sql: str) -> str:
    """The carry left above the top limb; negative exactly when the value is."""
    return f"aggregate({limbs_sql}, 0L, (c, x) -> {_floor_div('x + c', BASE)})"


def _magnitude_sql(limbs_sql: str) -> str:
    step = (
        f"named_struct('c', {_floor_div('x + acc.c', BASE)}, "
        f"'s', concat(lpad(cast(pmod(x + acc.c, {BASE}L) as string), 9, '0'), acc.s))"
    )
    body = (
        f"aggregate({limbs_sql}, named_struct('c', 0L, 's', ''), (acc, x) -> {step}, "
        "acc -> concat(cast(acc.c as string), acc.s))"
    )
    return f"regexp_replace({body}, '^0+(?=[0-9])', '')"


def limbs_to_decimal_sql(limbs_sql: str) -> str:
    """Exact signed base-10 text of (possibly un-normalised) limbs."""
    neg = f"transform({limbs_sql}, x -> 0L - x)"
    return (
        f"if({limbs_sign_carry_sql(limbs_sql)} < 0, concat('-', {_magnitude_sql(neg)}), "
        f"{_magnitude_sql(limbs_sql)})"
    )


def normalize_limbs_sql(limbs_sql: str) -> str:
    """Canonical limbs: every limb in [0, 10^9) except the sign-bearing top limb."""
    step = (
        f"named_struct('c', {_floor_div('x + acc.c', BASE)}, "
        f"'a', concat(acc.a, array(pmod(x + acc.c, {BASE}L))))"
    )
    return (
        f"aggregate({limbs_sql}, named_struct('c', 0L, 'a', cast(array() as array<bigint>)), "
        f"(acc, x) -> {step}, acc -> concat(acc.a, array(acc.c)))"
    )


def decimal_to_limbs_sql(text_sql: str) -> str:
    """Signed limbs of exact base-10 text (optional leading '-').

    The top limb takes all digits above the others', so text of up to 90 digits is exact; longer text fails.
    """
    return "array(" + ", ".join(decimal_limb_sql(text_sql, j) for j in range(N_LIMBS)) + ")"


def add_limbs_sql(a_sql: str, b_sql: str) -> str:
    """Limb-wise sum of two limb arrays of any lengths (result un-normalised)."""
    return (
        f"transform(sequence(0, greatest(size({a_sql}), size({b_sql})) - 1), "
        f"j -> coalesce(try_element_at({a_sql}, j + 1), 0L) + coalesce(try_element_at({b_sql}, j + 1), 0L))"
    )


def negate_limbs_sql(a_sql: str) -> str:
    return f"transform({a_sql}, x -> 0L - x)"


def decimal_limb_sql(text_sql: str, j: int) -> str:
    """Limb ``j`` (signed) of exact base-10 text, without building the whole array."""
    digits = f"regexp_replace({text_sql}, '^-', '')"
    mag = f"lpad({digits}, greatest(length({digits}), {9 * N_LIMBS + 9}), '0')"
    part = f"left({mag}, length({mag}) - {9 * N_LIMBS - 9})" if j == N_LIMBS - 1 else f"substring({mag}, {-9 * (j + 1)}, 9)"
    return f"cast({part} as bigint) * if(startswith({text_sql}, '-'), -1L, 1L)"


# Column helpers -------------------------------------------------------------


def hex_word_to_decimal(hex_sql: str, ndigits: int = 64, signed: bool = False) -> Column:
    """Exact base-10 text of a hex expression of ``ndigits`` digits (no ``0x``)."""
    limbs = signed_hex_to_limbs_sql(hex_sql, ndigits) if signed else hex_to_limbs_sql(hex_sql, ndigits)
    return F.expr(limbs_to_decimal_sql(limbs))


def limbs_to_decimal(limbs_sql: str) -> Column:
    return F.expr(limbs_to_decimal_sql(limbs_sql))


def decimal_to_limbs(text_sql: str) -> Column:
    return F.expr(decimal_to_limbs_sql(text_sql))


def sum_limbs_aggs(limbs_sql: str, prefix: str, n: int = N_LIMBS) -> list[Column]:
    """Per-limb ``sum`` aggregates of a limb array; rebuild with ``limbs_from_parts_sql``."""
    return [F.expr(f"coalesce(sum({limbs_sql}[{j}]), 0L)").alias(f"{prefix}{j}") for j in range(n)]


def limbs_from_parts_sql(prefix: str, n: int = N_LIMBS) -> str:
    return "array(" + ", ".join(f"{prefix}{j}" for j in range(n)) + ")"


def sum_limbs(limbs_sql: str) -> Column:
    """Aggregate: exact sum of a limb-array expression, as base-10 text."""
    arr = "array(" + ", ".join(f"coalesce(sum({limbs_sql}[{j}]), 0L)" for j in range(N_LIMBS)) + ")"
    return F.expr(limbs_to_decimal_sql(arr))


def sum_decimal_text(text_sql: str) -> Column:
    """Aggregate: exact sum of a base-10 text expression, as base-10 text.

    One ``sum`` per limb (so partial aggregation applies before the shuffle)
    and a single carry pass per output row.
    """
    arr = "array(" + ", ".join(f"coalesce(sum({decimal_limb_sql(text_sql, j)}), 0L)" for j in range(N_LIMBS)) + ")"
    return F.expr(limbs_to_decimal_sql(arr))


# DataFrame helpers for hot decode paths -------------------------------------


def with_word_limbs(df, hex_sql: str, out: str):
    """Add ``out``: canonical limbs of a 64-digit unsigned hex word, without lambdas.

    The raw limb sums are projected once, then carried limb by limb with plain
    ``%`` and ``div`` (all terms are non-negative), so the whole decode stays in
    generated code.
    """
    from pyspark.sql import functions as F

    raw = f"_{out}_raw"
    df = df.withColumn(raw, F.expr(hex_to_radix_limbs_sql(hex_sql, 64, BASE, N_LIMBS)))
    carry = "0L"
    digits = []
    for j in range(N_LIMBS):
        t = f"_{out}_t{j}"
        df = df.withColumn(t, F.expr(f"{raw}[{j}] + {carry}"))
        digits.append(f"{t} % {BASE}L")
        carry = f"{t} div {BASE}L"
    df = df.withColumn(out, F.expr("array(" + ", ".join(digits) + ")"))
    return df.drop(raw, *[f"_{out}_t{j}" for j in range(N_LIMBS)])


def canonical_limbs_to_decimal_sql(limbs_sql: str) -> str:
    """Base-10 text of canonical non-negative limbs (each in [0, 10^9)), without lambdas."""
    parts = ", ".join(f"lpad(cast({limbs_sql}[{j}] as string), 9, '0')" for j in reversed(range(N_LIMBS)))
    return f"regexp_replace(concat({parts}), '^0+(?=[0-9])', '')"


#: Added to a limb before it is divided, so that rounding is downwards for negative ones too.
_LIFT = 4 * 10**9


def with_decimal_text(df, parts: list[str], out: str):
    """Add ``out``: exact signed base-10 text of summed limbs, given as one SQL expression each, without lambdas.

    The sign is that of the carry above the top limb; a negative value is turned round before its digits are
    taken.  Same text as ``limbs_to_decimal_sql``, for sums of up to 4 billion canonical limbs.
    """
    from pyspark.sql import functions as F

    def carried(limbs: list[str]) -> tuple[list[str], str]:
        terms, carry = [], "0L"
        for limb in limbs:
            terms.append(f"({limb} + {carry})")
            carry = f"(({terms[-1]} + {_LIFT * BASE}L) div {BASE}L - {_LIFT}L)"
        return terms, carry

    limbs, sizes = [[f"_{out}_{kind}{j}" for j in range(len(parts))] for kind in ("l", "m")]
    neg = f"_{out}_neg"
    df = df.withColumns({limb: F.expr(p) for limb, p in zip(limbs, parts)})
    df = df.withColumn(neg, F.expr(f"{carried(limbs)[1]} < 0L"))
    df = df.withColumns({size: F.expr(f"if({neg}, 0L - {limb}, {limb})") for size, limb in zip(sizes, limbs)})
    terms, top = carried(sizes)
    digits = ", ".join([f"cast({top} as string)", *[f"lpad(cast(pmod({t}, {BASE}L) as string), 9, '0')" for t in reversed(terms)]])
    text = f"concat(if({neg}, '-', ''), regexp_replace(concat({digits}), '^0+(?=[0-9])', ''))"
    return df.withColumn(out, F.expr(text)).drop(neg, *limbs, *sizes)


def with_word_decimals(df, specs):
    """Add exact base-10 text columns of 64-digit lower-case hex word columns.

    ``specs`` lists ``(word, wide_sql, signed_sql, out)``: the word is read as
    two's complement where ``signed_sql`` holds, and ``out`` is null where
    ``wide_sql`` is false, so rows of other types skip the work.  A negative
    word is rendered as ``-(~w + 1)``: its complement's limbs with one added at
    the bottom of the carry chain.  The carry chain is plain integer
    arithmetic, so the whole decode stays in generated code.  Each word is fixed
    before the next one is decoded, which gives it a generated method of its own,
    small enough for the JVM to compile.
    """
    from ..session import fixed_columns

    def stage(frame, cols):
        return frame.select("*", *[F.expr(e).alias(n) for n, e in cols.items()])

    for word, wide, signed, out in specs:
        neg, h, r, text = (f"_{out}_{part}" for part in ("neg", "h", "r", "text"))
        df = stage(df, {neg: f"coalesce({signed}, false) AND substring({word}, 1, 1) IN ('8','9','a','b','c','d','e','f')"})
        flipped = f"translate({word}, '0123456789abcdef', 'fedcba9876543210')"
        df = stage(df, {h: f"if(coalesce({wide}, false), if({neg}, {flipped}, {word}), null)"})
        df = stage(df, {r: hex_to_radix_limbs_sql(h, 64, BASE, N_LIMBS)})
        carry = f"if({neg}, 1L, 0L)"
        limbs = []
        for j in range(N_LIMBS):
            t = f"({r}[{j}] + {carry})"
            limbs.append(f"{t} % {BASE}L")
            carry = f"({t} div {BASE}L)"
        parts = ", ".join(f"lpad(cast({x} as string), 9, '0')" for x in reversed(limbs))
        # The sign carries the null: a condition around the digits would keep their shared parts from being computed only once.
        sign = f"if({h} IS NULL, NULL, if({neg}, '-', ''))"
        df = stage(df, {text: f"concat({sign}, regexp_replace(concat({parts}), '^0+(?=[0-9])', ''))"})
        df = fixed_columns(df.drop(neg, h, r), **{out: text}).drop(text)
    return df
