"""What wallets and tokens do: hourly activity, standing approvals, liquidity provided, who funded whom, and lots spent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import wide
from ..functions.hexcodec import ZERO_ADDRESS
from ..layouts.evm import V3_BURN, V3_COLLECT, V3_MINT
from ..operators.canonical import drop_void, once_per_log
from ..operators.evm_decode import decode_logs
from ..operators.lots import match_lots
from ..operators.transfers import APPROVAL_TOPIC, decode_two_party, valid_two_party
from ..session import fresh_dir
from ..sources.tables import Tables
from .ledger import token_balances, transfers_of

LIMBS = range(wide.N_LIMBS)


def _text(limbs: list[str]) -> Column:
    return F.expr(wide.limbs_to_decimal_sql("array(" + ", ".join(limbs) + ")"))


def hourly_activity(transfers: DataFrame) -> DataFrame:
    """Per token and hour: transfers, volume, active addresses, mints, burns and net issuance so far.

    Each transfer gives a row for its sender and one for its recipient.  They are summed per address first, so a busy
    token's hour is spread over its addresses, and the zero address' own sums are the mints and burns.
    """
    hour = F.date_trunc("hour", "block_time").alias("hour")
    sides = F.inline(F.array(*[F.struct(F.col(c).alias("address"), F.lit(c == "from_address").alias("sent")) for c in ("from_address", "to_address")]))
    rows = transfers.select("token_address", hour, "amount_limbs", sides)
    sums = [F.sum(F.when(F.col("sent") == sent, F.col("amount_limbs")[j]).otherwise(0)).alias(f"{name}{j}") for name, sent in (("out", True), ("in", False)) for j in LIMBS]
    by_address = rows.groupBy("token_address", "hour", "address").agg(F.count_if("sent").alias("n"), *sums)
    nobody = F.col("address") == ZERO_ADDRESS
    hours = by_address.groupBy("token_address", "hour").agg(
        F.sum("n").alias("transfers"), F.count_if(~nobody).alias("active_addresses"),
        *[F.sum(f"out{j}").alias(f"volume{j}") for j in LIMBS],
        *[F.sum(F.when(nobody, F.col(f"{c}{j}")).otherwise(0)).alias(f"{name}{j}") for name, c in (("minted", "out"), ("burned", "in")) for j in LIMBS],
    )
    so_far = Window.partitionBy("token_address").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.select("*", *[F.sum(F.col(f"minted{j}") - F.col(f"burned{j}")).over(so_far).alias(f"net{j}") for j in LIMBS])
    amount = {name: _text([f"{name}{j}" for j in LIMBS]) for name in ("volume", "minted", "burned", "net")}
    return hours.select(
        "token_address", "hour", "transfers", amount["volume"].alias("volume"), "active_addresses",
        amount["minted"].alias("minted"), amount["burned"].alias("burned"), amount["net"].alias("net_issued"),
    )


def token_activity(spark: SparkSession, root: str) -> DataFrame:
    """Hourly figures of every token; the session's time zone should be UTC."""
    return hourly_activity(transfers_of(spark, root, carry=("block_time",)))


def standing_approvals(logs: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """The latest surviving approval of each token, owner and spender, unless it revokes."""
    cols = ["stream_id", "seq", "block_number", "block_hash", "log_index", "address", "topics", "data"]
    rows = decode_two_party(drop_void(valid_two_party(logs, APPROVAL_TOPIC).select(*cols), rollbacks), "owner", "spender", "allowance")
    # A copy of a log can't change which one is the latest, so copies need no removal of their own.
    place = F.struct("block_number", "log_index", "block_hash", -F.col("seq"))
    latest = rows.groupBy("token_address", "owner", "spender").agg(F.max_by(F.struct("allowance", F.col("block_number").alias("approved_block")), place).alias("last"))
    return latest.select("token_address", "owner", "spender", "last.*").where("allowance <> '0'")


def allowance_risk(spark: SparkSession, root: str) -> DataFrame:
    """What spenders could take now: each standing approval, and the part of it that the owner's balance covers."""
    t = Tables(spark, root)
    balances = token_balances(spark, root).withColumnRenamed("address", "owner")
    rows = standing_approvals(t.evm_logs, t.rollbacks).join(balances, ["token_address", "owner"], "left").na.fill("0", ["balance"])
    padded = [F.lpad(c, 9 * wide.N_LIMBS + 9, "0") for c in ("allowance", "balance")]
    at_risk = F.when(F.col("balance").startswith("-"), "0").when(padded[0] < padded[1], F.col("allowance")).otherwise(F.col("balance"))
    return rows.select("token_address", "owner", "spender", "allowance", "approved_block", "balance", at_risk.alias("at_risk"))


def liquidity_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's positions per pool and tick range: liquidity now, tokens deposited, withdrawn and collected."""
    t = Tables(spark, root)
    topics = [e.topic0 for e in (V3_MINT, V3_BURN, V3_COLLECT)]
    cols = ["stream_id", "seq", "block_number", "block_hash", "log_index", "address", "topic0", "topics", "data"]
    logs = drop_void(t.evm_logs.where(F.lower("topic0").isin(topics)).select(*cols), t.rollbacks)
    # Malformed logs go before copies are removed, so that they can't stand for a good copy.
    rows = once_per_log(decode_logs(logs, (V3_MINT, V3_BURN, V3_COLLECT), keep=cols[:5]).rows.select(
        *cols[:5], "event", F.col("contract").alias("pool"), F.col("fields")["owner"].alias("owner"),
        *[F.col("fields")[f"tick{end}"].cast("int").alias(f"tick_{end.lower()}") for end in ("Lower", "Upper")],
        *[F.col("fields")[c].alias(c) for c in ("amount", "amount0", "amount1")],
    ))
    key = ["pool", "owner", "tick_lower", "tick_upper"]
    sums = rows.groupBy(*key, "event").agg(*[wide.sum_decimal_text(c).alias(c) for c in ("amount", "amount0", "amount1")])

    def total(event: str, column: str, name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("event") == event, F.col(column))), F.lit("0")).alias(name)

    signed = "CASE event WHEN 'Mint' THEN amount WHEN 'Burn' THEN concat('-', amount) ELSE '0' END"
    events = {"Mint": "deposited", "Burn": "withdrawn", "Collect": "collected"}
    return sums.groupBy(*key).agg(
        wide.sum_decimal_text(signed).alias("liquidity"), *[total(e, f"amount{i}", f"{name}{i}") for e, name in events.items() for i in (0, 1)]
    )


def families(spark: SparkSession, transfers: DataFrame) -> DataFrame:
    """Each address with the sender of its first transfer, the root of that chain of funders, and the root's family size.

    ``transfers`` has ``at`` (a place in the chain), ``from_address`` and ``to_address``.  An address whose first transfer is
    one that it sent has no funder.  Funders always come earlier, so chains end.  Every round doubles the steps that
    each address has followed, and writes a table, so a lost executor costs at most one round.  Many addresses may
    share a root; only one row per join has it on the other side, so adaptive execution can split such a root's rows.
    """
    sides = F.inline(F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(None).cast("string").alias("funder")),
        F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("funder")),
    ))
    first = transfers.select("at", sides).groupBy("address").agg(F.min(F.struct("at", "funder")).alias("first")).select("address", "first.funder")
    steps = F.col("funder").isNotNull().cast("int")
    rows = _written(spark, first.select("*", F.coalesce("funder", "address").alias("root"), steps.alias("steps"), F.lit(True).alias("moved")))
    while not rows.where("moved and steps > 0").isEmpty():
        further = rows.select(F.col("address").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"))
        rows = _written(spark, rows.join(further, "root").select(
            "address", "funder", F.col("next").alias("root"), (F.col("steps") + F.col("more")).alias("steps"), (F.col("more") > 0).alias("moved")
        ))
    sizes = rows.groupBy("root").agg(F.count("*").alias("family_size"))
    return rows.join(sizes, "root").select("address", "funder", "root", "steps", "family_size")


def _written(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = fresh_dir(spark, "funders")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def funding_families(spark: SparkSession, root: str) -> DataFrame:
    """Wallets grouped by who first funded them with any token; mints, burns, self-transfers and zero amounts don't count."""
    parties = F.col("from_address") != F.col("to_address")
    moved = transfers_of(spark, root).where(parties & (F.col("amount") != "0") & (F.col("from_address") != ZERO_ADDRESS) & (F.col("to_address") != ZERO_ADDRESS))
    return families(spark, moved.select(F.struct("block_number", "log_index", "block_hash").alias("at"), "from_address", "to_address"))


def spent_lots(spark: SparkSession, root: str) -> DataFrame:
    """What each transfer out took from earlier receipts, oldest first: the basis for gains, taxes and holding times."""
    place = [F.col(f"{side}.{c}").alias(f"{side}_{name}") for side in ("acquired", "spent") for c, name in (("block_number", "block"), ("log_index", "log_index"), ("block_time", "time"))]
    return match_lots(transfers_of(spark, root, carry=("block_time",))).select("token_address", "address", *place, "amount")
