"""Solana jobs: instruction selection and decoding, program events, account states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import wide
from ..layouts import solana as S
from ..operators import borsh as B
from ..operators.prefix import running_max
from ..sources import scan
from ..sources.tables import Tables

POS = ["slot", "transaction_index", "instruction_index"]


def _static_total(layout: S.InstructionLayout) -> int | None:
    sizes = [B.static_size(f.type) for f in layout.args]
    return None if None in sizes else len(layout.prefix) // 2 + sum(sizes)


def detect_program(ins: DataFrame, layouts: tuple[S.InstructionLayout, ...]) -> str | None:
    """The program id whose instructions most often fit ``layouts`` (prefix and, where fixed, length).

    Used when no program id is given; a single value reaches the driver.
    """
    body = F.expr(B.BODY)
    fits = F.lit(False)
    for l in layouts:
        cond = body.startswith(l.prefix)
        size = _static_total(l)
        if size is not None:
            cond = cond & (F.length(body) == 2 * size)
        fits = fits | cond
    row = (
        ins.where(fits).groupBy("program_id").count().orderBy(F.desc("count"), "program_id").first()
    )
    return row["program_id"] if row else None


def pool_program(spark: SparkSession, root: str) -> str:
    return detect_program(Tables(spark, root).sol_instructions, S.WHIRLPOOL_INSTRUCTIONS) or S.WHIRLPOOL_PROGRAM


def token_program(spark: SparkSession, root: str) -> str:
    return detect_program(Tables(spark, root).sol_instructions, S.SPL_INSTRUCTIONS) or S.TOKEN_PROGRAM


def event_program(spark: SparkSession, root: str) -> str:
    ev = Tables(spark, root).sol_events
    fits = F.lit(False)
    for l in S.WHIRLPOOL_EVENTS:
        fits = fits | F.lower(F.regexp_replace("msg", "^0x", "")).startswith(l.prefix)
    row = ev.where(fits).groupBy("program_id").count().orderBy(F.desc("count"), "program_id").first()
    return row["program_id"] if row else S.WHIRLPOOL_PROGRAM


def scan_solana_instructions(spark: SparkSession, root: str, from_slot: int = 0, to_slot: int | None = None) -> DataFrame:
    """Instructions of an inclusive slot range with data as ``0x`` lower-case hex."""
    return scan.scan_solana_instructions(spark, root, from_slot, to_slot)


def filter_instructions(
    spark: SparkSession, root: str, program_id: str | None = None, prefixes=("f8c69e91e17587c8", "2b04ed0b1ac91e62")
) -> DataFrame:
    """Instructions of a program whose data starts with one of the 1, 2, 4 or 8-byte prefixes."""
    program_id = program_id or pool_program(spark, root)
    ps = [p.lower().removeprefix("0x") for p in prefixes]
    if any(len(p) not in (2, 4, 8, 16) for p in ps):
        raise ValueError("prefixes are 1, 2, 4 or 8 bytes")
    body = F.expr(B.BODY)
    cond = F.lit(False)
    for p in ps:
        cond = cond | body.startswith(p)
    return Tables(spark, root).sol_instructions.where((F.col("program_id") == program_id) & cond)


def busiest_role_account(ins: DataFrame, program_id: str, layout: S.InstructionLayout, role: str) -> str | None:
    i = layout.roles.index(role)
    row = (
        ins.where((F.col("program_id") == program_id) & F.expr(B.BODY).startswith(layout.prefix))
        .select(F.try_element_at("accounts", F.lit(i + 1)).alias("a"))
        .where(F.col("a").isNotNull())
        .groupBy("a").count().orderBy(F.desc("count"), "a").first()
    )
    return row["a"] if row else None


def filter_by_accounts(
    spark: SparkSession, root: str, program_id: str | None = None, layout: S.InstructionLayout | None = None,
    selection: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Instructions of a layout whose selected roles hold one of the given accounts.

    Roles are looked up by position (any position); a missing position never
    matches; base58 comparison is exact.  By default: pool swaps of the pool
    with the most swaps.
    """
    ins = Tables(spark, root).sol_instructions
    program_id = program_id or pool_program(spark, root)
    layout = layout or next(l for l in S.WHIRLPOOL_INSTRUCTIONS if l.name == "swap")
    if selection is None:
        top = busiest_role_account(ins, program_id, layout, "whirlpool")
        selection = {"whirlpool": [top] if top else []}
    cond = (F.col("program_id") == program_id) & F.expr(B.BODY).startswith(layout.prefix)
    for role, addrs in selection.items():
        i = layout.roles.index(role)
        cond = cond & F.coalesce(F.try_element_at("accounts", F.lit(i + 1)).isin(list(addrs)), F.lit(False))
    return ins.where(cond)


def decode_instructions_outputs(spark, root, program_id=None, layouts=S.WHIRLPOOL_INSTRUCTIONS, strict=False):
    program_id = program_id or detect_program(Tables(spark, root).sol_instructions, layouts)
    return B.decode_instructions(Tables(spark, root).sol_instructions, program_id, layouts, strict)


def decode_instructions(spark: SparkSession, root: str, program_id: str | None = None, layouts=S.WHIRLPOOL_INSTRUCTIONS) -> DataFrame:
    """Typed rows of a program's instructions: name, role-to-account map, argument map."""
    return decode_instructions_outputs(spark, root, program_id, layouts).rows


def decode_whirlpool_swaps(spark: SparkSession, root: str, program_id: str | None = None) -> DataFrame:
    """Pool swap and swapV2 instructions with pool, amounts, price limit and direction."""
    program_id = program_id or pool_program(spark, root)
    d = B.decode_instructions(Tables(spark, root).sol_instructions, program_id, S.WHIRLPOOL_SWAPS).rows
    a = F.col("args")
    return d.select(
        *POS, "instruction",
        F.when(F.col("instruction") == "swap", F.col("accounts")["whirlpool"]).otherwise(F.col("accounts")["whirlpool"]).alias("pool"),
        a["amount"].cast("decimal(20,0)").alias("amount"),
        a["otherAmountThreshold"].cast("decimal(20,0)").alias("other_amount_threshold"),
        a["sqrtPriceLimit"].alias("sqrt_price_limit"),
        (a["amountSpecifiedIsInput"] == "true").alias("amount_specified_is_input"),
        (a["aToB"] == "true").alias("a_to_b"),
    )


def decode_whirlpool_instructions(spark: SparkSession, root: str, program_id: str | None = None) -> DataFrame:
    """The pool program's other 44 instructions: liquidity, positions, fees, rewards, configuration."""
    program_id = program_id or pool_program(spark, root)
    return B.decode_instructions(Tables(spark, root).sol_instructions, program_id, S.WHIRLPOOL_OTHER_INSTRUCTIONS).rows


POSITION_STEPS = {
    "open": ("openPosition", "openPositionWithMetadata", "openBundledPosition"),
    "close": ("closePosition", "closeBundledPosition"),
    "add": ("increaseLiquidity", "increaseLiquidityV2"),
    "remove": ("decreaseLiquidity", "decreaseLiquidityV2"),
}


def lifetimes(instructions: DataFrame, range_slots: int = 100_000) -> DataFrame:
    """One row per opening of a liquidity position, with what was added and removed until it closed or opened again.

    ``instructions`` are decoded.  The latest opening or closing so far tells which life an instruction belongs to.  It is
    looked up within ranges of slots and carried between them, so a busy position is split among tasks.
    """
    step = F.coalesce(*[F.when(F.col("instruction").isin(*names), name) for name, names in POSITION_STEPS.items()])
    accounts, args = F.col("accounts"), F.col("args")
    rows = instructions.select(
        *POS, step.alias("step"), F.coalesce(accounts["position"], accounts["bundledPosition"]).alias("position"), accounts["whirlpool"].alias("whirlpool"),
        *[args[f"tick{end}Index"].cast("int").alias(f"tick_{end.lower()}") for end in ("Lower", "Upper")], args["liquidityAmount"].alias("amount"),
    ).where("step IS NOT NULL AND position IS NOT NULL").dropDuplicates(POS)
    # A closing still belongs to the life that it ends, so a second row of it, just after, ends that life.
    ends = F.when(F.col("step") == "close", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = rows.select("*", F.explode(ends).alias("ended"))
    mark = F.when((F.col("step") == "open") | F.col("ended"), F.struct(*POS, (F.col("step") == "open").alias("alive")))
    rows = running_max(rows.withColumn("mark", mark), ["position"], [*POS, "ended"], "mark", "life", "slot", range_slots)
    opening = F.col("step") == "open"
    return rows.where("life.alive AND NOT ended").groupBy("position", "life").agg(
        *[F.max(F.when(opening, F.col(c))).alias(c) for c in ("whirlpool", "tick_lower", "tick_upper")],
        wide.sum_decimal_text("if(step = 'add', amount, '0')").alias("added"), wide.sum_decimal_text("if(step = 'remove', amount, '0')").alias("removed"),
        F.max(F.when(F.col("step") == "close", F.col("slot"))).alias("closed_slot"),
    ).select(
        F.col("life.slot").alias("opened_slot"), "life.transaction_index", "life.instruction_index",
        "position", "whirlpool", "tick_lower", "tick_upper", "added", "removed", "closed_slot",
    )


def position_lifetimes(spark: SparkSession, root: str, program_id: str | None = None) -> DataFrame:
    """Liquidity positions of the pool program from opening to closing, with the liquidity added and removed."""
    rows = Tables(spark, root).pool_instructions
    program_id = program_id or detect_program(rows, S.WHIRLPOOL_OTHER_INSTRUCTIONS) or S.WHIRLPOOL_PROGRAM
    names = [n for steps in POSITION_STEPS.values() for n in steps]
    return lifetimes(B.decode_instructions(rows, program_id, tuple(l for l in S.WHIRLPOOL_OTHER_INSTRUCTIONS if l.name in names)).rows)


def decode_spl_instructions(spark: SparkSession, root: str, program_id: str | None = None) -> DataFrame:
    """The 25 token-program instructions, with amount and decimals as typed columns."""
    program_id = program_id or token_program(spark, root)
    d = B.decode_instructions(Tables(spark, root).sol_instructions, program_id, S.SPL_INSTRUCTIONS).rows
    return d.select(
        *POS, "instruction", "accounts",
        F.col("args")["amount"].cast("decimal(20,0)").alias("amount"),
        F.col("args")["decimals"].cast("int").alias("decimals"),
        "args",
    )


def decode_whirlpool_events_outputs(spark: SparkSession, root: str, program_id: str | None = None) -> B.DecodedRows:
    program_id = program_id or event_program(spark, root)
    ev = Tables(spark, root).sol_events.where(F.col("program_id") == program_id)
    return B.decode_records(ev, "msg", S.WHIRLPOOL_EVENTS, ["slot", "transaction_index", "log_index"])


def decode_whirlpool_events(spark: SparkSession, root: str, program_id: str | None = None) -> DataFrame:
    """Traded, LiquidityIncreased and LiquidityDecreased events of the pool program."""
    d = decode_whirlpool_events_outputs(spark, root, program_id).rows
    return d.select(
        "slot", "transaction_index", "log_index", F.col("_name").alias("event"),
        F.col("fields")["whirlpool"].alias("whirlpool"), "fields",
    )


def whirlpool_traded_volume(spark: SparkSession, root: str, program_id: str | None = None) -> DataFrame:
    """Per pool and direction: trade count and exact input, output and fee totals."""
    program_id = program_id or event_program(spark, root)
    ev = Tables(spark, root).sol_events.where(F.col("program_id") == program_id).dropDuplicates()
    traded = tuple(l for l in S.WHIRLPOOL_EVENTS if l.name == "Traded")
    d = B.decode_records(ev, "msg", traded, ["slot"]).rows
    f = F.col("fields")

    def total(name):
        return F.sum(f[name].cast("decimal(20,0)")).cast("decimal(38,0)")

    return d.groupBy(f["whirlpool"].alias("whirlpool"), (f["aToB"] == "true").alias("a_to_b")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        total("inputAmount").alias("input_amount"),
        total("outputAmount").alias("output_amount"),
        total("lpFee").alias("lp_fee"),
        total("protocolFee").alias("protocol_fee"),
    )


def account_layouts(kinds=("MintAccount", "TokenAccount", "FeeTier"), headers: dict[str, int] | None = None):
    headers = {**S.DEFAULT_HEADERS, **(headers or {})}
    return tuple(S.RecordLayout(k, "", S.ACCOUNTS[k], headers[k]) for k in kinds)


def decode_account_states_outputs(spark: SparkSession, root: str, kinds=("MintAccount", "TokenAccount", "FeeTier"), headers=None):
    acc = Tables(spark, root).sol_accounts
    return B.decode_records(acc, "data", account_layouts(kinds, headers), ["slot", "account", "kind", "data"], kind_col="kind")


def decode_account_states(spark: SparkSession, root: str) -> DataFrame:
    """Account snapshots decoded by kind (token mint, token account, fee tier)."""
    return decode_account_states_outputs(spark, root).rows.select("slot", "account", "kind", "fields")


def latest_account_states(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the decoded snapshot of the highest slot (ties: the greatest data), and the snapshot count."""
    d = decode_account_states_outputs(spark, root).rows
    return d.groupBy("account").agg(
        F.max_by(F.struct("kind", "slot", "fields"), F.struct("slot", "data")).alias("_l"),
        F.count(F.lit(1)).alias("n_snapshots"),
    ).select("account", "_l.kind", "_l.slot", "_l.fields", "n_snapshots")
