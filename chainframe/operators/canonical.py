"""The canonical chain: drop deliveries voided by rollbacks, and replays.

A rollback ``(stream_id, seq s, safe_block b)`` voids every row that its
stream delivered earlier (``seq < s``) above ``b``.  For a row delivered at
``seq = q`` the rule reduces to one threshold: the row is void when
``block_number > min(safe_block of the stream's rollbacks with seq > q)``.
That minimum is a step function of ``q``, constant between consecutive
rollbacks, so the rollbacks become disjoint ``[lo, hi)`` seq intervals with a
threshold each.

Rows find their interval through an equi-join on ``(stream_id, seq bucket)``
against the intervals exploded over the buckets they cover.  The exploded
table grows with the number of rollbacks, not with the logs, and is broadcast
only behind a row-count check, so the log table is filtered map-side with no
shuffle and no per-stream window (a stream may carry a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small

# Buckets of the seq axis used to turn the interval lookup into an equi-join.
TARGET_BUCKET_ROWS = 200_000


def rollback_intervals(rollbacks: DataFrame) -> DataFrame:
    """Per stream, ``[lo, hi)`` delivery intervals with their void threshold.

    Rollbacks per stream are few (one per reorganisation), so this small
    window over the rollbacks table alone is cheap.
    """
    rb = rollbacks.select("stream_id", "seq", "safe_block").dropDuplicates(["stream_id", "seq"])
    by_seq = Window.partitionBy("stream_id").orderBy("seq")
    suffix = Window.partitionBy("stream_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, 0)
    return rb.select(
        "stream_id",
        F.coalesce(F.lag("seq").over(by_seq), F.lit(0).cast("bigint")).alias("lo"),
        F.col("seq").alias("hi"),
        F.min("safe_block").over(suffix).alias("threshold"),
    )


def _bucket_width(intervals: DataFrame) -> int:
    span = intervals.agg(F.coalesce(F.sum("hi"), F.lit(0))).first()[0] or 0
    return max(1024, int(span // TARGET_BUCKET_ROWS) + 1)


def void_lookup(rollbacks: DataFrame) -> tuple[DataFrame, int]:
    """The rollback intervals exploded over seq buckets, and the bucket width.

    Building it runs two small jobs (the width and the broadcast size check);
    a caller filtering several tables against the same rollbacks builds it
    once and passes it to each ``drop_void``.
    """
    intervals = rollback_intervals(rollbacks)
    width = _bucket_width(intervals)
    lookup = intervals.select(
        F.col("stream_id").alias("_vs"),
        F.col("lo").alias("_vlo"),
        F.col("hi").alias("_vhi"),
        F.col("threshold").alias("_vt"),
        F.explode(F.sequence(F.expr(f"lo div {width}"), F.expr(f"(hi - 1) div {width}"))).alias("_vb"),
    )
    return broadcast_if_small(lookup), width


def drop_void(
    df: DataFrame, rollbacks: DataFrame | None, keep_flag: bool = False, lookup: tuple[DataFrame, int] | None = None
) -> DataFrame:
    """Rows of ``df`` (with ``stream_id, seq, block_number``) not voided by a rollback.

    With ``keep_flag`` all rows are kept and a boolean ``void`` column is added.
    ``lookup`` is a prepared ``void_lookup(rollbacks)``.
    """
    lookup, width = lookup or void_lookup(rollbacks)
    cond = (
        (F.col("stream_id") == F.col("_vs"))
        & (F.expr(f"seq div {width}") == F.col("_vb"))
        & (F.col("seq") >= F.col("_vlo"))
        & (F.col("seq") < F.col("_vhi"))
    )
    joined = df.join(lookup, cond, "left")
    void = F.coalesce(F.col("block_number") > F.col("_vt"), F.lit(False))
    if keep_flag:
        return joined.withColumn("void", void).drop("_vs", "_vlo", "_vhi", "_vt", "_vb")
    return joined.where(~void).drop("_vs", "_vlo", "_vhi", "_vt", "_vb")


LOG_IDENTITY = ["block_number", "block_hash", "log_index"]


def once_per_log(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per log identity, the delivery with the lowest ``seq``.

    A grouped ``min`` over a struct led by ``seq`` keeps the whole row; partial
    aggregation collapses replays map-side before the shuffle.
    """
    keys = keys or LOG_IDENTITY
    rest = [c for c in df.columns if c not in keys]
    ordered = ["seq"] + [c for c in rest if c != "seq"]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*ordered)).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in ordered])
        .select(*df.columns)
    )


def surviving_logs(logs: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """Logs of the canonical chain: void deliveries dropped, each log once."""
    return once_per_log(drop_void(logs, rollbacks))
