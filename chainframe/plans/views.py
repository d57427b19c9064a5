"""Batch counts, window warm-up, and the read views of signed-row and
last-write-wins tables built from the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import wide
from ..layouts.evm import ERC20_TRANSFER, V3_SWAP
from ..operators import forks as K
from ..operators import ledger as L
from ..operators import sinks
from ..operators.canonical import drop_void
from ..operators.quantiles import median_value
from ..operators.transfers import canonical_transfers, decode_two_party, valid_two_party
from ..session import fresh_dir
from ..sources.tables import Tables

N = wide.N_LIMBS


def batch_event_counts(spark: SparkSession, root: str, batch_blocks: int = 100) -> DataFrame:
    """Rows per decoded output (transfers, swaps) per block batch, with a running total per output.

    Every delivered row counts.  The running total is a window over the
    per-batch counts (one row per output and batch), not over log rows.
    """
    logs = Tables(spark, root).evm_logs
    hex_topics = "coalesce(forall(topics, t -> t rlike '^0x[0-9a-fA-F]{64}$'), false)"
    out = (
        F.when(
            (F.lower("topic0") == ERC20_TRANSFER.topic0) & F.expr(f"size(topics) = 3 AND {hex_topics}")
            & F.expr("coalesce(data rlike '^0x[0-9a-fA-F]{64}$', false)"), "transfers",
        ).when(
            (F.lower("topic0") == V3_SWAP.topic0) & F.expr(f"size(topics) = 3 AND {hex_topics}")
            & F.expr("coalesce(data rlike '^0x([0-9a-fA-F]{64}){5}$', false)"), "swaps",
        )
    )
    counts = (
        logs.where(F.lower("topic0").isin(ERC20_TRANSFER.topic0, V3_SWAP.topic0))
        .select(out.alias("output"), F.expr(f"block_number div {batch_blocks}").alias("batch_id"))
        .where(F.col("output").isNotNull())
        .groupBy("output", "batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("output").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("running_total", F.sum("n").over(w))


def warm_start_rows(transfers: DataFrame, cursor: int, first_block: int, lookback: int = 14400) -> DataFrame:
    """Per-block transfer sums a restarted volume stream needs: blocks ``[max(f, c - L + 1), c]``.

    The cursor block itself is included, also when it is the first block.
    """
    lo = max(first_block, cursor - lookback + 1)
    t = transfers.where((F.col("block_number") >= lo) & (F.col("block_number") <= cursor))
    return L.block_sums(t).select(
        "token_address", "block_number",
        F.expr(wide.limbs_to_decimal_sql(wide.limbs_from_parts_sql("_s"))).alias("block_sum"),
    )


def warm_start_window(
    spark: SparkSession, root: str, cursor: int | None = None, first_block: int | None = None, lookback: int = 14400
) -> DataFrame:
    """Rolling-window state rebuilt from raw history for a restart at ``cursor``.

    Defaults: the stream's first block is the lowest block of the logs and
    the cursor is the median block.
    """
    t = Tables(spark, root)
    if cursor is None or first_block is None:
        if first_block is None:
            first_block = t.evm_logs.agg(F.min("block_number")).first()[0]
        if cursor is None:
            cursor = median_value(t.evm_logs, "block_number")
    return warm_start_rows(canonical_transfers(t.evm_logs, t.rollbacks, carry=()), cursor, first_block, lookback)


DELIVERY = ["stream_id", "seq", "block_hash"]


def _delivered_transfers(logs: DataFrame) -> DataFrame:
    """Valid transfers of every delivery, each delivered row once (replayed copies collapse)."""
    v = valid_two_party(logs).dropDuplicates(["stream_id", "seq", "log_index"])
    return decode_two_party(v)


def signed_balance_log(logs: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """What a signed-row sink holds for balance rows.

    A ``+1`` row per leg as written at delivery (surviving legs carry their
    running balance; voided legs the balance they showed on their own fork),
    and a ``-1`` copy of each voided row per rollback that voids it.
    """
    cols = ["token_address", "address", "block_number", "log_index", "leg", "new_balance"]
    every = _delivered_transfers(logs)
    flagged = drop_void(every, rollbacks, keep_flag=True)
    canon = canonical_transfers(logs, rollbacks, carry=())
    live = L.balance_history(L.legs(canon)).select(*cols)
    # Balances as seen on the delivering fork: all delivered legs in chain order.
    own = ("seq", "stream_id", "void")
    fork_view = L.balance_history(L.legs(flagged, extra=own), tiebreak=own)
    # Voided rows are few, but finding them takes every leg; written once, they serve all that follows.
    path = fresh_dir(logs.sparkSession, "voided_balances")
    fork_view.where("void").select(*cols, "stream_id", "seq").write.parquet(path)
    void_rows = logs.sparkSession.read.parquet(path)
    plus = live.withColumn("sign", F.lit(1)).unionByName(void_rows.select(*cols).withColumn("sign", F.lit(1)))
    minus = K.cancelling_rows(void_rows, rollbacks).select(*cols, "sign")
    return plus.unionByName(minus)


def collapse_signed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Live balance rows of the signed-row log: voided rows cancelled by their -1 copies."""
    t = Tables(spark, root)
    return sinks.collapse_signed_rows(signed_balance_log(t.evm_logs, t.rollbacks))


def volume_rows_per_delivery(logs: DataFrame, rollbacks: DataFrame, lookback: int = 14400, batch_blocks: int = 100) -> DataFrame:
    """Rolling-volume rows as a last-write-wins sink receives them: one per delivered block version.

    Each delivered version reports the canonical volume of the previous
    ``lookback - 1`` blocks plus its own block's transfer amounts.
    """
    every = _delivered_transfers(logs)
    own = every.groupBy("token_address", "block_number", "stream_id", "seq").agg(*L._limb_sums("amount_limbs", "_o"))
    # Every delivered transfer is added up once; the sums are read twice.
    path = fresh_dir(logs.sparkSession, "delivered_sums")
    own.write.parquet(path)
    own = logs.sparkSession.read.parquet(path)
    prev_at = own.select("token_address", (F.col("block_number") - 1).alias("block_number")).distinct()
    prev = L.rolling_sums(canonical_transfers(logs, rollbacks, carry=()), lookback - 1, report=prev_at)
    j = own.join(prev.withColumn("block_number", F.col("block_number") + 1), ["token_address", "block_number"], "left")
    return wide.with_decimal_text(j, [f"coalesce(_v{i}, 0L) + _o{i}" for i in range(N)], "rolling_volume").select(
        "token_address", "block_number", "rolling_volume",
        F.expr(f"block_number div {batch_blocks}").alias("batch_id"), "seq",
    )


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Last-write-wins read of rolling-volume rows: the newest (batch, delivery) row per token and block."""
    t = Tables(spark, root)
    rows = volume_rows_per_delivery(t.evm_logs, t.rollbacks)
    return sinks.latest_by_key(rows, ["token_address", "block_number"], ["batch_id", "seq"]).select(
        "token_address", "block_number", "rolling_volume", "seq"
    )


BATCH_EVENT_COUNTS_SQL = f"""
WITH c AS (
  SELECT CASE
      WHEN lower(topic0) = '{ERC20_TRANSFER.topic0}' AND len(topics) = 3
           AND len(list_filter(topics, lambda x: NOT coalesce(regexp_full_match(x, '0x[0-9a-fA-F]{{64}}'), false))) = 0
           AND coalesce(regexp_full_match(data, '0x[0-9a-fA-F]{{64}}'), false) THEN 'transfers'
      WHEN lower(topic0) = '{V3_SWAP.topic0}' AND len(topics) = 3
           AND len(list_filter(topics, lambda x: NOT coalesce(regexp_full_match(x, '0x[0-9a-fA-F]{{64}}'), false))) = 0
           AND coalesce(regexp_full_match(data, '0x([0-9a-fA-F]{{64}}){{5}}'), false) THEN 'swaps'
    END AS output,
    block_number // 100 AS batch_id
  FROM evm_logs)
SELECT output, batch_id, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY output ORDER BY batch_id) AS running_total
FROM c WHERE output IS NOT NULL GROUP BY output, batch_id
"""
