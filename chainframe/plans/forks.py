"""Fork and finality jobs over the delivery log: watermarks, tails, ancestors,
fork resolution, rollbacks and their undo on keyed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wide
from ..operators import forks as K
from ..operators import ledger as L
from ..operators.quantiles import median_value
from ..operators.transfers import canonical_transfers
from ..session import fresh_dir
from ..sources.tables import Tables


def finalized_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per head report, the running maximum finalized head of its stream, with its hash."""
    return K.finalized_watermark(Tables(spark, root).head_reports)


def unfinalized_tail(spark: SparkSession, root: str, keep: int = 1000) -> DataFrame:
    """Per stream, local-chain cursors at or above the finalized watermark, newest ``keep``."""
    t = Tables(spark, root)
    return K.unfinalized_tail(t.block_headers, t.head_reports, t.rollbacks, keep)


def common_ancestor(spark: SparkSession, root: str) -> DataFrame:
    """Per fork, the last agreeing block before the first hash mismatch with the consensus sample."""
    t = Tables(spark, root)
    return K.common_ancestor(t.forks, t.consensus_samples, t.block_headers, t.rollbacks)


def resolve_forks(spark: SparkSession, root: str) -> DataFrame:
    """Per fork: rollback to the common ancestor, else to the finalized head, else unrecoverable."""
    t = Tables(spark, root)
    return K.resolve_forks(t.forks, t.consensus_samples, t.block_headers, t.head_reports, t.rollbacks)


def canonical_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The winning version of each block per stream, and whether it links to its predecessor."""
    t = Tables(spark, root)
    return K.canonical_blocks(t.block_headers, t.rollbacks)


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Streams whose delivery numbers (block versions and rollbacks together) skip a value.

    Delivery numbers of a stream count 1, 2, 3, ...; a missing number means a
    delivery never landed, so every view built from that stream may be wrong
    from there on.  One row per such stream with how many numbers are missing
    (``first_seq`` above 1 also counts).
    """
    t = Tables(spark, root)
    return K.seq_gaps(t.block_headers, t.rollbacks)


def rollback_rows(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Per rollback, the log rows it removes and the rows its stream keeps.

    The surviving log table is written as a side output.
    """
    t = Tables(spark, root)
    report, surviving = K.rollback_rows(t.evm_logs, t.rollbacks)
    surviving.write.mode("overwrite").parquet(out_path or fresh_dir(spark, "surviving_logs"))
    return report


def reorg_report(spark: SparkSession, root: str) -> DataFrame:
    """Per rollback: reorganisation depth, orphaned logs and the orphaned block range."""
    t = Tables(spark, root)
    return K.reorg_report(t.block_headers, t.evm_logs, t.rollbacks)


def default_safe_block(spark: SparkSession, root: str) -> int:
    """The median block of the logs: a safe block with history on both sides."""
    return median_value(Tables(spark, root).evm_logs, "block_number")


def undo_above(transfers: DataFrame, safe_block: int) -> DataFrame:
    """Balances and send counts rolled back to ``safe_block`` by subtracting later deltas.

    Keys with legs only above the safe block are dropped, so the result equals a
    recomputation over blocks up to it.  A delta above the safe block without a
    stored balance fails the job.
    """
    legs = L.legs(transfers)
    state = L.balance_limbs(legs, out="_bal")
    above = L.balance_limbs(legs.where(F.col("block_number") > safe_block), out="_up")
    kept = legs.where(F.col("block_number") <= safe_block).select(*L.KEY).distinct()
    checked = above.join(state, L.KEY, "left").select(
        *L.KEY,
        "_up",
        F.when(F.col("_bal").isNull(), F.raise_error(F.lit("rollback delta without a stored balance")))
        .otherwise(F.col("_bal")).alias("_bal"),
    )
    undone = state.join(kept, L.KEY, "left_semi").join(checked.select(*L.KEY, "_up"), L.KEY, "left")
    zero = "array(" + ", ".join(["0L"] * wide.N_LIMBS) + ")"
    bal = wide.add_limbs_sql("_bal", wide.negate_limbs_sql(f"coalesce(_up, {zero})"))
    counts = L.send_counts(transfers.where(F.col("block_number") <= safe_block))
    # The check must run even when no row of it survives the semi-join.
    guard = checked.where(F.col("_bal").isNull())
    out = undone.select(*L.KEY, F.expr(wide.limbs_to_decimal_sql(bal)).alias("balance"))
    return (
        out.join(counts, L.KEY, "left")
        .select(*L.KEY, "balance", F.coalesce("send_count", F.lit(0).cast("bigint")).alias("send_count"))
        .unionByName(guard.select(*L.KEY, F.lit(None).cast("string").alias("balance"),
                                  F.lit(None).cast("bigint").alias("send_count")))
    )


def rollback_balances(spark: SparkSession, root: str, safe_block: int | None = None) -> DataFrame:
    """Balances and send counts as of a safe block, undone from the current state."""
    t = Tables(spark, root)
    if safe_block is None:
        safe_block = default_safe_block(spark, root)
    return undo_above(canonical_transfers(t.evm_logs, t.rollbacks, carry=()), safe_block)


def balance_change_rows(transfers: DataFrame) -> DataFrame:
    """Change rows of the balances table: the balance of each key after each block it changed in."""
    deltas = L.balance_limbs(L.legs(transfers), L.KEY + ["block_number"], out="delta_limbs").select(
        *L.KEY, "block_number", F.lit(0).cast("int").alias("transaction_index"),
        F.lit(0).alias("log_index"), F.lit(0).alias("leg"), "delta_limbs",
    )
    return L.balance_history(deltas).select(*L.KEY, "block_number", F.col("new_balance").alias("balance"))


def restore_as_of(changes: DataFrame, cursor: int) -> DataFrame:
    """A keyed table as of ``cursor``: each key's last change at or below it."""
    return (
        changes.where(F.col("block_number") <= cursor)
        .groupBy(*L.KEY)
        .agg(F.max_by(F.struct("balance", "block_number"), "block_number").alias("_c"))
        .select(*L.KEY, F.col("_c.balance").alias("balance"), F.col("_c.block_number").alias("as_of_block"))
    )


def restore_state_as_of(spark: SparkSession, root: str, cursor: int | None = None) -> DataFrame:
    """Balances as of a cursor block (default: the median block), from the table's change rows."""
    t = Tables(spark, root)
    if cursor is None:
        cursor = default_safe_block(spark, root)
    return restore_as_of(balance_change_rows(canonical_transfers(t.evm_logs, t.rollbacks, carry=())), cursor)


def reconcile(pairs: DataFrame, strict: bool = False) -> DataFrame:
    """Decide per (state_block, sink_block) pair: resume, roll back (to the sink cursor) or fail.

    Equal cursors (both null included) resume; state ahead of the sink rolls
    back to the sink cursor (null: everything), or fails in strict mode; state
    behind the sink, or missing while the sink has a cursor, fails.
    """
    s, k = F.col("state_block"), F.col("sink_block")
    ahead = s.isNotNull() & (k.isNull() | (s > k))
    action = F.when(s.eqNullSafe(k), "resume").when(ahead, "fail" if strict else "rollback").otherwise("fail")
    return pairs.select(
        "state_block", "sink_block", action.alias("action"),
        F.when(action == "rollback", k).alias("rollback_to"),
    )


def purge_past_cursor(sink_rows: DataFrame, cursor: int | None) -> DataFrame:
    """Sink rows kept on restart: those at or below the saved cursor (none without one)."""
    if cursor is None:
        return sink_rows.limit(0)
    return sink_rows.where(F.col("block_number") <= cursor)


# Reference SQL (DuckDB) over the same tables.
_SURVIVING_HEADERS_SQL = """
rb AS (SELECT DISTINCT stream_id, seq, safe_block FROM rollbacks),
s AS (SELECT * FROM block_headers h WHERE NOT EXISTS (
        SELECT 1 FROM rb WHERE rb.stream_id = h.stream_id AND rb.seq > h.seq AND rb.safe_block < h.block_number)),
w AS (SELECT stream_id, block_number, max(seq) AS seq, arg_max(block_hash, seq) AS block_hash,
             arg_max(parent_hash, seq) AS parent_hash FROM s GROUP BY stream_id, block_number)"""

FINALIZED_WATERMARK_SQL = """
WITH m AS (
  SELECT stream_id, seq, max(finalized_number) OVER (
           PARTITION BY stream_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_number
  FROM head_reports)
SELECT m.stream_id, m.seq, m.watermark_number,
       (SELECT r.finalized_hash FROM head_reports r
        WHERE r.stream_id = m.stream_id AND r.seq <= m.seq AND r.finalized_number = m.watermark_number
        ORDER BY r.seq LIMIT 1) AS watermark_hash
FROM m
"""

CANONICAL_BLOCKS_SQL = f"""
WITH {_SURVIVING_HEADERS_SQL}
SELECT stream_id, block_number, seq, block_hash,
       CASE WHEN lag(block_hash) OVER (PARTITION BY stream_id ORDER BY block_number) IS NULL THEN NULL
            ELSE lower(lag(block_hash) OVER (PARTITION BY stream_id ORDER BY block_number)) = lower(parent_hash)
       END AS parent_ok
FROM w
"""

UNFINALIZED_TAIL_SQL = f"""
WITH {_SURVIVING_HEADERS_SQL},
wm AS (SELECT stream_id, max(finalized_number) AS wm FROM head_reports
       WHERE finalized_number IS NOT NULL GROUP BY stream_id),
t AS (SELECT w.stream_id, w.block_number, w.block_hash,
             row_number() OVER (PARTITION BY w.stream_id ORDER BY w.block_number DESC) AS rn
      FROM w LEFT JOIN wm USING (stream_id)
      WHERE wm.wm IS NULL OR w.block_number >= wm.wm)
SELECT stream_id, block_number, block_hash FROM t WHERE rn <= 1000
"""

DELIVERY_GAPS_SQL = """
WITH seqs AS (
  SELECT stream_id, seq FROM block_headers UNION ALL SELECT stream_id, seq FROM rollbacks
), per AS (
  SELECT stream_id, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT seq) AS n_seq
  FROM seqs GROUP BY stream_id
)
SELECT stream_id, first_seq, last_seq, n_seq, last_seq - first_seq + 1 - n_seq AS missing
FROM per WHERE last_seq - first_seq + 1 <> n_seq OR first_seq <> 1
"""

ROLLBACK_ROWS_SQL = """
WITH rb AS (SELECT DISTINCT stream_id, seq, safe_block FROM rollbacks)
SELECT rb.stream_id, rb.seq, rb.safe_block,
       (SELECT count(*) FROM evm_logs e WHERE e.stream_id = rb.stream_id AND e.seq < rb.seq
          AND e.block_number > rb.safe_block) AS removed,
       (SELECT count(*) FROM evm_logs e WHERE e.stream_id = rb.stream_id AND NOT EXISTS (
          SELECT 1 FROM rb r2 WHERE r2.stream_id = e.stream_id AND r2.seq > e.seq
            AND r2.safe_block < e.block_number)) AS remaining
FROM rb
"""
