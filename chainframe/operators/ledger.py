"""Token ledgers over decoded transfers: legs, balances, counts, history, volume.

Every sum is exact: amounts travel as base-10^9 limbs, each limb is summed
natively (so partial aggregation and window frames work as usual), and one
carry pass per output row renders the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import wide
from ..functions.hexcodec import ZERO_ADDRESS

N = wide.N_LIMBS
KEY = ["token_address", "address"]
POSITION = ["block_number", "transaction_index", "log_index"]


def legs(transfers: DataFrame, require_tx_index: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Leg 0 debits the sender, leg 1 credits the recipient; zero-address legs dropped.

    Output: token_address, address, block_number, transaction_index, log_index,
    leg, delta_limbs, delta (exact text).  With ``require_tx_index`` a transfer
    without transaction_index fails the job.
    """
    tx = F.col("transaction_index")
    if require_tx_index:
        tx = F.when(tx.isNull(), F.raise_error(F.lit("transfer without transaction_index"))).otherwise(tx)
    neg = wide.negate_limbs_sql("amount_limbs")
    df = transfers.select(
        "token_address",
        "block_number",
        tx.alias("transaction_index"),
        "log_index",
        *extra,
        F.inline(
            F.array(
                F.struct(
                    F.lit(0).alias("leg"), F.col("from_address").alias("address"), F.expr(neg).alias("delta_limbs")
                ),
                F.struct(F.lit(1).alias("leg"), F.col("to_address").alias("address"), F.col("amount_limbs").alias("delta_limbs")),
            )
        ),
    )
    return df.where(F.col("address") != ZERO_ADDRESS).withColumn(
        "delta", F.expr(wide.limbs_to_decimal_sql("delta_limbs"))
    )


def _limb_sums(col: str = "delta_limbs", prefix: str = "_s") -> list:
    return wide.sum_limbs_aggs(col, prefix)


def _render(df: DataFrame, out: str, prefix: str = "_s") -> DataFrame:
    return wide.with_decimal_text(df, [f"{prefix}{j}" for j in range(N)], out)


def balances(legs_df: DataFrame, keys: list[str] | None = None, out: str = "balance") -> DataFrame:
    """Exact sum of deltas per key (default token and address)."""
    keys = keys or KEY
    return _render(legs_df.groupBy(*keys).agg(*_limb_sums()), out).select(*keys, out)


def balance_limbs(legs_df: DataFrame, keys: list[str] | None = None, out: str = "limbs") -> DataFrame:
    """Per-key limb sums kept as an array, for further exact arithmetic."""
    keys = keys or KEY
    return legs_df.groupBy(*keys).agg(*_limb_sums()).select(
        *keys, F.expr(wide.limbs_from_parts_sql("_s")).alias(out)
    )


def send_counts(transfers: DataFrame) -> DataFrame:
    """Transfers sent per token and sender; mints (zero-address sender) excluded."""
    return (
        transfers.where(F.col("from_address") != ZERO_ADDRESS)
        .groupBy("token_address", F.col("from_address").alias("address"))
        .agg(F.count(F.lit(1)).alias("send_count"))
    )


def block_deltas(legs_df: DataFrame) -> DataFrame:
    return balances(legs_df, KEY + ["block_number"], "delta")


def balance_history(
    legs_df: DataFrame, bucket_blocks: int = 1000, tiebreak: tuple[str, ...] = (), opening: DataFrame | None = None
) -> DataFrame:
    """The running balance after every leg, in chain order, per token and address.

    A window partitioned by (token, address) alone would put a hot exchange
    wallet in one task.  Instead the running sum is taken within block buckets
    (``block_number div bucket_blocks``), and each bucket adds the exclusive
    prefix of the totals of the key's earlier buckets.  The totals table has one
    row per key and bucket, so its own window stays small for any key.

    ``opening`` has what keys held before their first leg here: limb sums ``_t0..`` per key, counted as an earlier bucket.
    """
    order = POSITION + list(tiebreak) + ["leg"]
    b = legs_df.withColumn("_bucket", F.expr(f"block_number div {bucket_blocks}"))
    inner = Window.partitionBy(*KEY, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select(
        *KEY, *order, "_bucket",
        *[F.sum(F.col("delta_limbs")[j]).over(inner).alias(f"_l{j}") for j in range(N)],
    )
    totals = b.groupBy(*KEY, "_bucket").agg(*_limb_sums("delta_limbs", "_t"))
    if opening is not None:
        totals = totals.unionByName(opening.withColumn("_bucket", F.lit(-1).cast("bigint")))
    before = Window.partitionBy(*KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *KEY, "_bucket", *[F.coalesce(F.sum(f"_t{j}").over(before), F.lit(0).cast("bigint")).alias(f"_o{j}") for j in range(N)]
    )
    joined = local.join(offsets, KEY + ["_bucket"], "left")
    total = [f"_l{j} + coalesce(_o{j}, 0L)" for j in range(N)]
    return wide.with_decimal_text(joined, total, "new_balance").select(*KEY, *order, "new_balance")


def block_sums(transfers: DataFrame) -> DataFrame:
    """Per token and block: the exact sum of transfer amounts as limb parts ``_s0..``."""
    return transfers.groupBy("token_address", "block_number").agg(*_limb_sums("amount_limbs"))


def rolling_volume(transfers: DataFrame, lookback: int = 14400, report: DataFrame | None = None) -> DataFrame:
    """Per token, exact sum of amounts in blocks ``(b - lookback, b]``.

    Reported at each block where the token has a transfer, or at the
    ``(token_address, block_number)`` rows of ``report`` (volume '0' when the
    window is empty).  Per-block sums are bucketed by ``block_number div
    lookback`` and each is copied into the next bucket too, so every window
    frame lies within one (token, bucket) partition of at most two lookbacks of
    blocks, however busy the token.
    """
    return _render(rolling_sums(transfers, lookback, report), "rolling_volume", "_v").select("token_address", "block_number", "rolling_volume")


def rolling_sums(transfers: DataFrame, lookback: int = 14400, report: DataFrame | None = None) -> DataFrame:
    """The rows of ``rolling_volume`` with their limb sums ``_v0..`` instead of text, for further arithmetic."""
    sums = block_sums(transfers).withColumn("_own", F.lit(True))
    if report is not None:
        zero = [F.lit(0).cast("bigint").alias(f"_s{j}") for j in range(N)]
        extra = report.select("token_address", "block_number", *zero, F.lit(True).alias("_own"))
        sums = sums.withColumn("_own", F.lit(False)).unionByName(extra)
    b = sums.withColumn("_bucket", F.expr(f"block_number div {lookback}"))
    copied = b.select(
        "token_address", "block_number", *[f"_s{j}" for j in range(N)],
        F.inline(F.array(
            F.struct(F.col("_bucket").alias("_pb"), F.col("_own").alias("_keep")),
            F.struct((F.col("_bucket") + 1).alias("_pb"), F.lit(False).alias("_keep")),
        )),
    )
    w = Window.partitionBy("token_address", "_pb").orderBy("block_number").rangeBetween(-(lookback - 1), 0)
    framed = copied.select(
        "token_address", "block_number", "_keep",
        *[F.sum(f"_s{j}").over(w).alias(f"_v{j}") for j in range(N)],
    )
    return framed.where("_keep").drop("_keep")


def touched_addresses(transfers: DataFrame, batch_blocks: int = 100) -> DataFrame:
    """Per block batch and token, each non-zero address touched and whether it sent."""
    sides = transfers.select(
        F.expr(f"block_number div {batch_blocks}").alias("batch_id"),
        "token_address",
        F.inline(F.array(
            F.struct(F.col("from_address").alias("address"), F.lit(True).alias("sent")),
            F.struct(F.col("to_address").alias("address"), F.lit(False).alias("sent")),
        )),
    ).where(F.col("address") != ZERO_ADDRESS)
    return sides.groupBy("batch_id", "token_address", "address").agg(F.max("sent").alias("sent"))


def add_deltas_to_state(state: DataFrame, batch_legs: DataFrame) -> DataFrame:
    """Stored balances of the keys a batch touches, plus the batch's net delta.

    ``state`` has token_address, address, balance (text).  Missing keys start
    at zero; untouched keys do not appear.  Only the touched keys of the state
    are joined, so the lookup reads as much state as the batch needs.
    """
    delta = balance_limbs(batch_legs, out="_d")
    old = state.select(*KEY, F.col("balance").alias("old_balance"))
    j = delta.join(old, KEY, "left").withColumn("old_balance", F.coalesce("old_balance", F.lit("0")))
    new = wide.add_limbs_sql(wide.decimal_to_limbs_sql("old_balance"), "_d")
    return j.select(*KEY, "old_balance", F.expr(wide.limbs_to_decimal_sql(new)).alias("new_balance"))
