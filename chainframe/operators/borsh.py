"""Layout-driven Borsh decoding of Solana instructions, events and accounts.

Layouts become SQL: each field reads its little-endian bytes at an offset
that the previous fields determine (variable-length options, vectors and
strings contribute their tags and lengths), so a whole table decodes in one
projection.  Addresses become base58 in the JVM (see ``hexcodec.base58_sql``).
Values are text: base-10 integers, 'true'/'false', base58, enum variant names,
and JSON for structs and arrays.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import hexcodec as H
from ..layouts.solana import ENUMS, STRUCTS, Field, InstructionLayout, RecordLayout
from ..session import fixed_columns

_UINT = {"u8": 1, "u16": 2, "u32": 4, "u64": 8, "u128": 16}
_INT = {"i8": 1, "i16": 2, "i32": 4, "i64": 8, "i128": 16}
_names = itertools.count()


def _fresh() -> str:
    return f"kk{next(_names)}"


def _add(off, size):
    if isinstance(off, int) and isinstance(size, int):
        return off + size
    return f"({off} + {size})"


def _byte(body: str, off) -> str:
    return f"substring({body}, 1 + 2 * ({off}), 2)"


def static_size(t: str) -> int | None:
    if t in _UINT:
        return _UINT[t]
    if t in _INT:
        return _INT[t]
    if t in ("bool",) or t in ENUMS:
        return 1
    if t == "address":
        return 32
    if t.startswith("option4("):
        inner = static_size(t[8:-1])
        return None if inner is None else 4 + inner
    if t.endswith("]") and "[" in t:
        elem, n = t[:-1].rsplit("[", 1)
        s = static_size(elem)
        return None if s is None else s * int(n)
    if t in STRUCTS:
        sizes = [static_size(f.type) for f in STRUCTS[t]]
        return None if None in sizes else sum(sizes)
    return None


@dataclass
class Piece:
    value: str  # SQL of the value (text, or a struct / array for compound types)
    size: object  # int or SQL
    scalar: bool  # True when ``value`` is already text
    check: str = "true"  # extra validity condition (option tags)


def decode_type(t: str, body: str, off) -> Piece:
    """SQL for a value of Borsh type ``t`` starting at byte ``off`` of ``body``."""
    if t in _UINT:
        return Piece(H.le_uint_sql(body, str(off), _UINT[t]), _UINT[t], True)
    if t in _INT:
        return Piece(H.le_int_sql(body, str(off), _INT[t]), _INT[t], True)
    if t == "bool":
        return Piece(f"if({_byte(body, off)} = '00', 'false', 'true')", 1, True)
    if t == "address":
        return Piece(H.base58_sql(f"substring({body}, 1 + 2 * ({off}), 64)"), 32, True)
    if t in ENUMS:
        names = ", ".join(f"'{v}'" for v in ENUMS[t])
        return Piece(f"try_element_at(array({names}), cast(conv({_byte(body, off)}, 16, 10) as int) + 1)", 1, True)
    if t == "string":
        ln = f"cast({H.le_uint_sql(body, str(off), 4)} as bigint)"
        return Piece(f"decode(unhex(substring({body}, 1 + 2 * ({off} + 4), 2 * {ln})), 'UTF-8')", f"(4 + {ln})", True)
    if t.startswith("option4("):
        inner = decode_type(t[8:-1], body, _add(off, 4))
        tag = f"cast({H.le_uint_sql(body, str(off), 4)} as bigint)"
        return Piece(f"if({tag} = 0, null, {inner.value})", _add(4, inner.size), inner.scalar,
                     f"({tag} in (0, 1))")
    if t.startswith("option("):
        inner = decode_type(t[7:-1], body, _add(off, 1))
        tag = _byte(body, off)
        size = f"(1 + if({tag} = '00', 0, {inner.size}))"
        return Piece(f"if({tag} = '00', null, {inner.value})", size, inner.scalar, f"({tag} in ('00', '01'))")
    if t.startswith("array("):
        elem = t[6:-1]
        s = static_size(elem)
        if s is None:
            raise ValueError(f"vector of variable-size elements: {t}")
        k = _fresh()
        ln = f"cast({H.le_uint_sql(body, str(off), 4)} as int)"
        inner = decode_type(elem, body, f"({off} + 4 + {k} * {s})")
        return Piece(f"transform(array_repeat(0, {ln}), (z{k}, {k}) -> {inner.value})", f"(4 + {ln} * {s})", False)
    if t.endswith("]") and "[" in t:
        elem, n = t[:-1].rsplit("[", 1)
        s = static_size(elem)
        k = _fresh()
        inner = decode_type(elem, body, f"({off} + {k} * {s})")
        return Piece(f"transform(sequence(0, {int(n) - 1}), {k} -> {inner.value})", s * int(n), False)
    if t in STRUCTS:
        parts, checks, cur = [], [], off
        for f in STRUCTS[t]:
            p = decode_type(f.type, body, cur)
            parts += [f"'{f.name}'", p.value]
            checks.append(p.check)
            cur = _add(cur, p.size)
        size = cur - off if isinstance(cur, int) and isinstance(off, int) else f"({cur} - {off})"
        return Piece(f"named_struct({', '.join(parts)})", size, False, " and ".join(checks))
    raise ValueError(f"unknown Borsh type: {t}")


def fields_sql(fields: tuple[Field, ...], body: str, start) -> tuple[str, object, str]:
    """(map SQL of name to text, total size, validity check) of consecutive fields."""
    parts, checks, cur = [], [], start
    for f in fields:
        p = decode_type(f.type, body, cur)
        parts += [f"'{f.name}'", p.value if p.scalar else f"to_json({p.value})"]
        checks.append(p.check)
        cur = _add(cur, p.size)
    m = f"map({', '.join(parts)})" if parts else "cast(map() as map<string,string>)"
    return m, cur, " and ".join(checks) if checks else "true"


BODY = "lower(regexp_replace(data, '^0x', ''))"


@dataclass
class DecodedRows:
    rows: DataFrame
    rejects: DataFrame


def _case(pairs: list[tuple[str, str]], key: str = "_name") -> str:
    return "CASE " + " ".join(f"WHEN {key} = '{n}' THEN {v}" for n, v in pairs) + " END"


def _array_sql(vals: list) -> str:
    if not vals:
        return "cast(array() as array<string>)"
    return f"array({', '.join(repr(v) for v in vals)})"


def _lookup_sql(entries: dict[str, str]) -> str:
    """A constant map from layout name to a SQL constant."""
    return "map(" + ", ".join(f"'{k}', {v}" for k, v in entries.items()) + ")"


def _static_args(df: DataFrame, layouts: list[InstructionLayout], body: str) -> tuple[DataFrame, str]:
    """Add per-slot values of fixed-size layouts; return the SQL of their argument map.

    Argument ``i`` of every fixed-size layout sits at a constant offset, so
    slot ``i`` is decoded by one ``CASE`` over the types that some layout puts
    there, reading at the offset looked up for the row's layout.  Code size
    then follows the widest layout and the handful of types, not the number of
    layouts.
    """
    width = max((len(l.args) for l in layouts), default=0)
    offsets, types, names = {}, {}, {}
    for l in layouts:
        off, offs = len(l.prefix) // 2, []
        for f in l.args:
            offs.append(off)
            off += static_size(f.type)
        offsets[l.name] = "array(" + ", ".join(str(o) for o in offs) + ")" if offs else "cast(array() as array<int>)"
        types[l.name] = _array_sql([f.type for f in l.args])
        names[l.name] = _array_sql([f.name for f in l.args])
    df = df.select(
        "*",
        F.expr(f"try_element_at({_lookup_sql(types)}, _name)").alias("_st"),
        F.expr(f"try_element_at({_lookup_sql(offsets)}, _name)").alias("_so"),
    )
    df = df.select(
        "*",
        *[F.expr(f"try_element_at(_st, {i + 1})").alias(f"_t{i}") for i in range(width)],
        *[F.expr(f"try_element_at(_so, {i + 1})").alias(f"_o{i}") for i in range(width)],
    )
    values = []
    for i in range(width):
        here = sorted({l.args[i].type for l in layouts if len(l.args) > i})
        whens = []
        for t in here:
            piece = decode_type(t, body, f"_o{i}")
            v = piece.value if piece.scalar else f"to_json({piece.value})"
            whens.append(f"WHEN _t{i} = '{t}' THEN {v}")
        values.append(f"CASE {' '.join(whens)} END")
    df = df.select("*", *[F.expr(v).alias(f"_v{i}") for i, v in enumerate(values)])
    arr = f"slice(array({', '.join(f'_v{i}' for i in range(width))}), 1, size(_st))" if width else "cast(array() as array<string>)"
    m = f"if(_st IS NULL, NULL, map_from_arrays(try_element_at({_lookup_sql(names)}, _name), {arr}))"
    return df, m


def decode_instructions(
    ins: DataFrame, program_id: str, layouts: tuple[InstructionLayout, ...], strict: bool = False
) -> DecodedRows:
    """Decode the instructions of one program by prefix; misfits go to rejects.

    A row decodes when its data holds exactly the prefix and the arguments'
    bytes.  ``accounts`` maps each role to the account at its position (null
    when missing); ``args`` maps argument names to text.  With ``strict`` a
    row of the program with an unknown prefix fails the job.

    Fixed-size layouts decode slot by slot (see ``_static_args``); only the
    layouts with options, strings or vectors carry per-layout expressions.
    """
    body = "_body"
    ordered = sorted(layouts, key=lambda l: -len(l.prefix))
    match = "CASE " + " ".join(f"WHEN startswith(_body, '{l.prefix}') THEN '{l.name}'" for l in ordered) + " END"
    df = fixed_columns(ins.where(F.col("program_id") == program_id), _body=BODY)
    df = fixed_columns(df, _name=match)
    if strict:
        df = df.withColumn("_name", F.when(F.col("_name").isNull(), F.raise_error(F.lit("unknown instruction prefix"))).otherwise(F.col("_name")))
    fixed = [l for l in layouts if all(static_size(f.type) is not None for f in l.args)]
    varied = [l for l in layouts if l not in fixed]
    sizes = {l.name: str(len(l.prefix) // 2 + sum(static_size(f.type) for f in l.args)) for l in fixed}
    dyn_args, dyn_sizes, dyn_checks = [], [], []
    for l in varied:
        m, size, check = fields_sql(l.args, body, len(l.prefix) // 2)
        dyn_args.append((l.name, m))
        dyn_sizes.append((l.name, str(size)))
        dyn_checks.append((l.name, check))
    roles = _lookup_sql({l.name: _array_sql(list(l.roles)) for l in layouts})
    nbytes = "(length(_body) div 2)"
    size_sql = "coalesce(" + ", ".join(
        ([f"try_element_at({_lookup_sql(sizes)}, _name)"] if sizes else []) + ([_case(dyn_sizes)] if varied else [])
    ) + ")"
    varied_names = ", ".join(f"'{l.name}'" for l in varied)
    bad_tag = f"_name IN ({varied_names}) AND NOT coalesce({_case(dyn_checks)}, false)" if varied else "false"
    reason = (
        "CASE WHEN _name IS NULL THEN 'unknown_prefix' "
        "WHEN NOT (_body rlike '^([0-9a-f]{2})*$') THEN 'not_hex' "
        f"WHEN {nbytes} <> {size_sql} THEN 'bad_length' "
        f"WHEN {bad_tag} THEN 'bad_tag' END"
    )
    df = df.withColumn("_reason", F.expr(reason))
    pos = ["slot", "transaction_index", "instruction_index"]
    good = df.where(F.col("_reason").isNull())
    parts = []
    if fixed:
        good, static_map = _static_args(good, fixed, body)
        parts.append(static_map)
    if varied:
        parts.append(_case(dyn_args))
    args = parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"
    rows = good.select(
        *pos, F.col("_name").alias("instruction"),
        F.expr(
            f"map_from_arrays(try_element_at({roles}, _name), "
            f"transform(try_element_at({roles}, _name), (r, i) -> try_element_at(accounts, i + 1)))"
        ).alias("accounts"),
        F.expr(args).alias("args"),
    )
    rejects = df.where(F.col("_reason").isNotNull()).select(
        *pos, "program_id", F.col("_name").alias("instruction"), F.col("_reason").alias("reason")
    )
    return DecodedRows(rows, rejects)


def decode_records(
    df: DataFrame, hex_col: str, layouts: tuple[RecordLayout, ...], keep: list[str], exact: bool = False,
    kind_col: str | None = None,
) -> DecodedRows:
    """Decode prefixed (events) or kind-tagged (accounts) records.

    Events are recognised by their 8-byte prefix; accounts by ``kind_col``,
    with each layout's ``header_bytes`` skipped.  A record must hold at least
    its fields' bytes (exactly, with ``exact``).
    """
    d = fixed_columns(df, _body=f"lower(regexp_replace({hex_col}, '^0x', ''))")
    if kind_col:
        match = "CASE " + " ".join(f"WHEN {kind_col} = '{l.name}' THEN '{l.name}'" for l in layouts) + " END"
    else:
        match = "CASE " + " ".join(f"WHEN startswith(_body, '{l.prefix}') THEN '{l.name}'" for l in layouts) + " END"
    d = fixed_columns(d, _name=match)
    maps, sizes, checks = [], [], []
    for l in layouts:
        start = len(l.prefix) // 2 + l.header_bytes
        m, size, check = fields_sql(l.fields, "_body", start)
        maps.append((l.name, m))
        sizes.append((l.name, str(size)))
        checks.append((l.name, check))
    nbytes = "(length(_body) div 2)"
    op = "<>" if exact else "<"
    reason = (
        "CASE WHEN _name IS NULL THEN 'unknown_prefix' "
        "WHEN NOT (_body rlike '^([0-9a-f]{2})*$') THEN 'not_hex' "
        f"WHEN {nbytes} {op} ({_case(sizes)}) THEN 'short_data' "
        f"WHEN NOT coalesce({_case(checks)}, false) THEN 'bad_tag' END"
    )
    d = d.withColumn("_reason", F.expr(reason))
    rows = d.where(F.col("_reason").isNull()).select(*keep, F.col("_name").alias("_name"), F.expr(_case(maps)).alias("fields"))
    rejects = d.where(F.col("_reason").isNotNull()).select(*keep, F.col("_name"), F.col("_reason").alias("reason"))
    return DecodedRows(rows, rejects)
