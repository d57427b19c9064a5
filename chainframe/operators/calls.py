"""Decoding of recorded contract calls (input and output words) by selector.

A call matches a function when the first 4 bytes of its input equal the
function's selector.  Static values occupy one head word; dynamic values
(``string``, ``bytes``, ``T[]``) hold a byte offset in the head that points
at a length word followed by the contents.  Decoded values are text: lower-case
``0x`` addresses, exact base-10 integers, 'true'/'false', UTF-8 strings, ``0x``
bytes and JSON arrays of element texts.

Layouts are data, not code: constant maps give each function's parameter
names and value kinds, and every head slot is decoded by one ``CASE`` over the
kind.  The generated code therefore grows with the widest function and the
handful of kinds, not with the number of functions, and stays inside
whole-stage code generation however many layouts are passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import hexcodec as H
from ..functions import wide
from ..layouts.evm import FunctionLayout, Param

HEX_BYTES = "^0x([0-9a-fA-F]{2})*$"


def kind(typ: str) -> str:
    """The decoding kind of an ABI type: how its word (or words) become text."""
    if typ.endswith("[]"):
        return "array:" + kind(typ[:-2])
    if typ in ("address", "bool", "string", "bytes"):
        return typ
    if typ.startswith("bytes"):
        return "b" + typ[5:]
    if typ.startswith("uint"):
        return "u64" if int(typ[4:] or 256) <= 64 else "u256"
    if typ.startswith("int"):
        return "i64" if int(typ[3:] or 256) <= 64 else "i256"
    raise ValueError(f"unsupported ABI type: {typ}")


def _offset_sql(word: str) -> str:
    """A head word read as a byte offset or length; null unless it is below 2^32."""
    return f"if(substring({word}, 1, 56) rlike '^0*$', cast(conv(substring({word}, 57, 8), 16, 10) as bigint), null)"


def _static_sql(word: str, k: str, kinds: set[str]) -> str:
    """Text of a one-word value of kind ``k`` (a SQL expression), for the given kinds only."""
    branches = {
        "address": lambda: H.address_of_word_sql(word),
        "bool": lambda: f"if(trim(LEADING '0' FROM {word}) = '', 'false', 'true')",
        "u64": lambda: H.small_uint_of_word_sql(word),
        "i64": lambda: H.small_int_of_word_sql(word),
        "u256": lambda: wide.limbs_to_decimal_sql(wide.hex_to_limbs_sql(word)),
        "i256": lambda: wide.limbs_to_decimal_sql(wide.signed_hex_to_limbs_sql(word)),
    }
    whens = [f"WHEN {k} = '{x}' THEN {branches[x]()}" for x in sorted(kinds) if x in branches]
    fixed = sorted(x for x in kinds if x not in branches)
    if fixed:
        whens.append(f"WHEN {k} IN ({', '.join(repr(x) for x in fixed)}) THEN "
                     f"concat('0x', substring({word}, 1, 2 * cast(substring({k}, 2) as int)))")
    return f"CASE {' '.join(whens)} END" if whens else "CAST(NULL AS STRING)"


def _stage(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add several SQL-expression columns in one projection."""
    return df.select("*", *[F.expr(sql).alias(name) for name, sql in cols.items()]) if cols else df


def _lookup_sql(entries: dict[str, list[str]]) -> str:
    """A constant map from function name to an array of strings."""
    parts = []
    for name, vals in entries.items():
        arr = f"array({', '.join(repr(v) for v in vals)})" if vals else "cast(array() as array<string>)"
        parts += [f"'{name}'", arr]
    return f"map({', '.join(parts)})"


def _params_map(df: DataFrame, layouts, side: str, body: str, out: str) -> DataFrame:
    """Add ``out``: name-to-text map of the ``side`` ('args' or 'returns') parameters.

    ``{out}_ok`` tells whether the body holds all of them, so that reject
    reasons need not look at the decoded values.

    Head slot ``i`` is decoded by a ``CASE`` over the kinds that some layout
    places at slot ``i``.  Word, offset and length are columns of their own so
    later expressions refer to them instead of repeating them, and a failed
    bounds check nulls the length, so no array is ever sized from a bad offset.
    """
    params: dict[str, tuple[Param, ...]] = {f.name: getattr(f, side) for f in layouts}
    width = max((len(p) for p in params.values()), default=0)
    names = _lookup_sql({n: [p.name for p in ps] for n, ps in params.items()})
    kinds_of = _lookup_sql({n: [kind(p.type) for p in ps] for n, ps in params.items()})
    at = [{kind(ps[i].type) for ps in params.values() if len(ps) > i} for i in range(width)]
    b, ks = f"_{out}_b", f"_{out}_k"
    df = _stage(df, {b: body, ks: f"try_element_at({kinds_of}, _fn)"})
    slot = [f"_{out}{i}_" for i in range(width)]
    nlen = f"length({b})"
    dyn = [i for i in range(width) if any(x in ("string", "bytes") or x.startswith("array:") for x in at[i])]
    wide_at = [i for i in range(width) if at[i] & {"u256", "i256"}]
    df = _stage(df, {f"{slot[i]}k": f"try_element_at({ks}, {i + 1})" for i in range(width)})
    df = _stage(df, {f"{slot[i]}w": f"if({slot[i]}k IS NULL, NULL, {H.word_sql(b, i)})" for i in range(width)})
    df = _stage(df, {
        f"{slot[i]}o": f"if({slot[i]}k IN ('string', 'bytes') OR startswith({slot[i]}k, 'array:'), "
                       f"{_offset_sql(slot[i] + 'w')}, NULL)" for i in dyn
    })
    df = _stage(df, {
        f"{slot[i]}l": f"if({slot[i]}o IS NULL, NULL, {_offset_sql(f'substring({b}, 1 + 2 * {slot[i]}o, 64)')})"
        for i in dyn
    })
    oks = {}
    for i in dyn:
        p = slot[i]
        size = f"if(startswith({p}k, 'array:'), 32 * {p}l, {p}l)"
        oks[f"{p}ok"] = (
            f"if({p}o IS NULL, {p}k IS NULL OR NOT ({p}k IN ('string', 'bytes') OR startswith({p}k, 'array:')), "
            f"coalesce(2 * {p}o + 64 <= {nlen} AND 2 * ({p}o + 32 + {size}) <= {nlen}, false))"
        )
    df = _stage(df, oks)
    df = _stage(df, {f"{slot[i]}n": f"if({slot[i]}ok, {slot[i]}l, NULL)" for i in dyn})
    if wide_at:
        df = wide.with_word_decimals(df, [
            (f"{slot[i]}w", f"{slot[i]}k IN ('u256', 'i256')", f"{slot[i]}k = 'i256'", f"{slot[i]}d") for i in wide_at
        ])
    values = {}
    for i in range(width):
        p, here = slot[i], at[i]
        whens = []
        if i in wide_at:
            whens.append(f"WHEN {p}k IN ('u256', 'i256') THEN {p}d")
        if i in dyn:
            content = f"substring({b}, 1 + 2 * {p}o + 64, 2 * {p}n)"
            whens.append(f"WHEN NOT {p}ok THEN NULL")
            if "string" in here:
                whens.append(f"WHEN {p}k = 'string' THEN decode(unhex({content}), 'UTF-8')")
            if "bytes" in here:
                whens.append(f"WHEN {p}k = 'bytes' THEN concat('0x', {content})")
            elem_kinds = {x[6:] for x in here if x.startswith("array:")}
            if elem_kinds:
                elem = f"substring({b}, 1 + 2 * {p}o + 64 + 64 * e, 64)"
                elems = f"transform(sequence(0, {p}n - 1), e -> {_static_sql(elem, f'substring({p}k, 7)', elem_kinds)})"
                whens.append(f"WHEN startswith({p}k, 'array:') THEN if({p}n = 0, '[]', to_json({elems}))")
        static = here - {"u256", "i256", "string", "bytes"} - {x for x in here if x.startswith("array:")}
        if static:
            whens.append(f"ELSE {_static_sql(p + 'w', p + 'k', static)}")
        values[f"{p}v"] = f"CASE WHEN {p}k IS NULL THEN NULL {' '.join(whens)} END"
    df = _stage(df, values)
    checks = " AND ".join([f"{nlen} >= 64 * size({ks})"] + [f"{slot[i]}ok" for i in dyn])
    arr = f"slice(array({', '.join(p + 'v' for p in slot)}), 1, size({ks}))" if slot else "cast(array() as array<string>)"
    m = f"map_from_arrays(try_element_at({names}, _fn), {arr})"
    df = _stage(df, {f"{out}_ok": checks})
    df = _stage(df, {out: f"if({out}_ok, {m}, null)"})
    return df.drop(b, ks, *[p + s for p in slot for s in ("k", "w", "o", "l", "ok", "n", "d", "v")])


def decode_calls(calls: DataFrame, layouts: tuple[FunctionLayout, ...]) -> tuple[DataFrame, DataFrame]:
    """Decoded calls and a count of rejects by reason.

    ``returns`` is null for an unrecorded (null) or reverted (``0x``) output, or
    one too short for the declared returns; ``args`` is null for a short input.
    """
    selectors = ", ".join(f"'{f.selector}', '{f.name}'" for f in layouts)
    named = calls.withColumn("_fn", F.expr(f"try_element_at(map({selectors}), lower(substring(input, 1, 10)))"))
    named = named.withColumn("_in_ok", F.expr(f"coalesce(input rlike '{HEX_BYTES}', false)"))
    named = named.withColumn(
        "_out_ok", F.expr(f"output IS NOT NULL AND output <> '0x' AND coalesce(output rlike '{HEX_BYTES}', false)")
    )
    decoded = _params_map(named.where("_fn IS NOT NULL"), layouts, "args", "lower(substring(input, 11))", "_args")
    decoded = _params_map(decoded, layouts, "returns", "lower(substring(output, 3))", "_returns")
    decoded = decoded.withColumn("args", F.expr("if(_in_ok, _args, null)")).withColumn(
        "returns", F.expr("if(_out_ok, _returns, null)")
    )
    rows = decoded.select(
        "block_number",
        "transaction_index",
        F.lower("address").alias("contract"),
        F.col("_fn").alias("function"),
        "args",
        "returns",
    )
    reason = (
        "CASE WHEN NOT (_in_ok AND _args_ok) THEN 'short_input' "
        "WHEN output IS NULL THEN 'output_not_recorded' "
        "WHEN output = '0x' THEN 'reverted' "
        "WHEN NOT (_out_ok AND _returns_ok) THEN 'short_output' END"
    )
    unknown = named.where("_fn IS NULL").select(F.lit("unknown_selector").alias("reason"))
    failed = decoded.select(F.expr(reason).alias("reason")).where("reason IS NOT NULL")
    rejects = unknown.unionByName(failed).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return rows, rejects
