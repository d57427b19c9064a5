"""Forks and finality: watermarks, rollback pairs, ancestors and resolution.

Deliveries are append-only: every block version and every rollback carries
the stream's delivery number ``seq``.  A rollback ``(s, b)`` voids the
stream's earlier deliveries above block ``b``.  Nothing here is partitioned by
stream alone: ordered scans use the bucketed forms in ``prefix``, and
rollback-to-delivery matching is an equi-join on block numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from .canonical import drop_void
from .prefix import previous_row, running_max

SEQ_BUCKET = 100_000


def finalized_watermark(head_reports: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Per report: the highest finalized number so far on its stream, with its hash.

    Lower, equal and absent reports change nothing; on equal numbers the
    earliest report keeps its hash (the struct orders by number, then by
    ``-seq``).
    """
    v = F.when(
        F.col("finalized_number").isNotNull(),
        F.struct(F.col("finalized_number").alias("n"), (-F.col("seq")).alias("o"), F.col("finalized_hash").alias("h")),
    )
    df = head_reports.withColumn("_v", v)
    out = running_max(df, ["stream_id"], ["seq"], "_v", "_w", "seq", width)
    return out.select(
        "stream_id", "seq", F.col("_w.n").alias("watermark_number"), F.col("_w.h").alias("watermark_hash")
    )


def stream_watermarks(head_reports: DataFrame) -> DataFrame:
    """Per stream: the highest non-null finalized number ever reported."""
    return head_reports.where(F.col("finalized_number").isNotNull()).groupBy("stream_id").agg(
        F.max("finalized_number").alias("watermark")
    )


def surviving_versions(headers: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """Block versions not voided by a later rollback of their stream."""
    return drop_void(headers, rollbacks)


def latest_versions(headers: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """Per (stream, block number), the surviving version with the highest seq."""
    s = surviving_versions(headers, rollbacks)
    return s.groupBy("stream_id", "block_number").agg(
        F.max_by(F.struct("seq", "block_hash", "parent_hash"), "seq").alias("_v")
    ).select("stream_id", "block_number", "_v.seq", "_v.block_hash", "_v.parent_hash")


def canonical_blocks(headers: DataFrame, rollbacks: DataFrame, width: int = 10_000) -> DataFrame:
    """The winning version per block, and whether it links to the previous delivered block."""
    v = latest_versions(headers, rollbacks)
    p = previous_row(v, ["stream_id"], "block_number", ["block_hash"], "_prev_", width)
    return p.select(
        "stream_id", "block_number", "seq", "block_hash",
        F.when(F.col("_prev_block_hash").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.lower("_prev_block_hash") == F.lower("parent_hash"))
        .alias("parent_ok"),
    )


def seq_gaps(headers: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """Streams whose delivery numbers (blocks and rollbacks) are not 1..n without gaps."""
    seqs = headers.select("stream_id", "seq").unionByName(rollbacks.select("stream_id", "seq"))
    return (
        seqs.groupBy("stream_id")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count_distinct("seq").alias("n_seq"))
        .where((F.col("last_seq") - F.col("first_seq") + 1 != F.col("n_seq")) | (F.col("first_seq") != 1))
        .withColumn("missing", F.col("last_seq") - F.col("first_seq") + 1 - F.col("n_seq"))
    )


def unfinalized_tail(headers: DataFrame, head_reports: DataFrame, rollbacks: DataFrame, keep: int = 1000) -> DataFrame:
    """Cursors of the local chain at or above the stream's watermark, the newest ``keep``.

    ``row_number() <= keep`` lets Spark apply a per-group limit before the
    shuffle, so at most ``keep`` rows per stream and partition move.
    """
    from pyspark.sql import Window

    v = latest_versions(headers, rollbacks)
    wm = F.broadcast(stream_watermarks(head_reports))  # one row per stream
    t = v.join(wm, "stream_id", "left").where(
        F.col("watermark").isNull() | (F.col("block_number") >= F.col("watermark"))
    )
    w = Window.partitionBy("stream_id").orderBy(F.desc("block_number"))
    return t.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep).select(
        "stream_id", "block_number", "block_hash"
    )


def _rollback_reach(deliveries: DataFrame, rollbacks: DataFrame, width: int) -> DataFrame:
    """Each rollback with ``reach`` = the highest block its stream delivered before it."""
    d = deliveries.select("stream_id", "seq", "block_number", F.lit(0).alias("_k"))
    r = rollbacks.select("stream_id", "seq", F.lit(None).cast("bigint").alias("block_number"), F.lit(1).alias("_k"))
    both = d.unionByName(r)
    m = running_max(both, ["stream_id"], ["seq", "_k"], "block_number", "_reach", "seq", width)
    rb = rollbacks.dropDuplicates(["stream_id", "seq"]).select("stream_id", "seq", "safe_block")
    return rb.join(m.where(F.col("_k") == 1).select("stream_id", "seq", F.col("_reach").alias("reach")), ["stream_id", "seq"])


def rollback_pairs(deliveries: DataFrame, rollbacks: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Every (rollback, voided delivery) pair.

    ``deliveries`` has stream_id, seq, block_number (plus any payload).  A
    rollback voids deliveries with a lower seq above its safe block; those lie
    between ``safe_block + 1`` and the highest block delivered before it, so
    each rollback is exploded over that reorganised span (its depth) and
    matched by an equi-join on (stream_id, block_number).
    """
    reach = _rollback_reach(deliveries, rollbacks, width)
    span = reach.where(F.col("reach") > F.col("safe_block")).select(
        F.col("stream_id"),
        F.col("seq").alias("rb_seq"),
        "safe_block",
        F.explode(F.sequence(F.col("safe_block") + 1, F.col("reach"))).alias("block_number"),
    )
    span = broadcast_if_small(span)
    return deliveries.join(span, ["stream_id", "block_number"]).where(F.col("seq") < F.col("rb_seq"))


def first_void(pairs: DataFrame) -> DataFrame:
    """Per voided delivery (stream_id, seq, block_number): the seq of the first rollback voiding it."""
    return pairs.groupBy("stream_id", "seq", "block_number").agg(F.min("rb_seq").alias("first_rb_seq"))


def _local_candidates(forks, samples, headers, rollbacks, width):
    """Sample rows joined to the fork's local chain version of the same block."""
    s = samples.dropDuplicates(["fork_id", "block_number"]).select(
        "fork_id", "block_number", F.col("block_hash").alias("sample_hash")
    )
    f = forks.select("fork_id", "stream_id", F.col("seq").alias("fork_seq"))
    sf = s.join(f, "fork_id")
    h = headers.select("stream_id", "seq", "block_number", "block_hash")
    cand = sf.join(h, ["stream_id", "block_number"]).where(F.col("seq") < F.col("fork_seq"))
    pairs = rollback_pairs(h, rollbacks, width).select("stream_id", "seq", "block_number", "rb_seq")
    voided = cand.join(pairs, ["stream_id", "seq", "block_number"]).where(F.col("rb_seq") < F.col("fork_seq"))
    live = cand.join(voided.select("fork_id", "stream_id", "seq", "block_number").distinct(),
                     ["fork_id", "stream_id", "seq", "block_number"], "left_anti")
    return live.groupBy("fork_id", "block_number").agg(
        F.max_by(F.struct("block_hash", "sample_hash"), "seq").alias("_v")
    ).select("fork_id", "block_number", F.col("_v.block_hash").alias("local_hash"), F.col("_v.sample_hash").alias("sample_hash"))


def common_ancestor(forks, samples, headers, rollbacks, width: int = SEQ_BUCKET) -> DataFrame:
    """Per fork: the highest matching block below the first hash mismatch, or null."""
    c = _local_candidates(forks, samples, headers, rollbacks, width).withColumn(
        "_match", F.lower("local_hash") == F.lower("sample_hash")
    )
    firsts = c.groupBy("fork_id").agg(F.min(F.when(~F.col("_match"), F.col("block_number"))).alias("_mis"))
    anc = (
        c.join(firsts, "fork_id")
        .where(F.col("_match") & (F.col("_mis").isNull() | (F.col("block_number") < F.col("_mis"))))
        .groupBy("fork_id")
        .agg(F.max_by(F.struct("block_number", "local_hash"), "block_number").alias("_a"))
    )
    return forks.select("fork_id").distinct().join(anc, "fork_id", "left").select(
        "fork_id", F.col("_a.block_number").alias("ancestor_number"), F.col("_a.local_hash").alias("ancestor_hash")
    )


def watermark_as_of_forks(forks: DataFrame, head_reports: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Per fork: the stream's watermark over reports with seq at or below the fork's seq."""
    v = F.when(
        F.col("finalized_number").isNotNull(),
        F.struct(F.col("finalized_number").alias("n"), (-F.col("seq")).alias("o"), F.col("finalized_hash").alias("h")),
    )
    reps = head_reports.select("stream_id", "seq", F.lit(0).alias("_k"), F.lit(None).cast("bigint").alias("fork_id"), v.alias("_v"))
    fk = forks.select("stream_id", "seq", F.lit(1).alias("_k"), "fork_id", F.lit(None).alias("_v"))
    both = reps.unionByName(fk.withColumn("_v", F.col("_v").cast(reps.schema["_v"].dataType)))
    m = running_max(both, ["stream_id"], ["seq", "_k"], "_v", "_w", "seq", width)
    return m.where(F.col("_k") == 1).select(
        "fork_id", F.col("_w.n").alias("watermark_number"), F.col("_w.h").alias("watermark_hash")
    )


def resolve_forks(forks, samples, headers, head_reports, rollbacks, width: int = SEQ_BUCKET) -> DataFrame:
    """Per fork: 'ancestor', else 'finalized' when the whole sample lies below the watermark, else 'unrecoverable'."""
    anc = common_ancestor(forks, samples, headers, rollbacks, width)
    wm = watermark_as_of_forks(forks, head_reports, width)
    top = samples.groupBy("fork_id").agg(F.max("block_number").alias("_top"))
    j = forks.select("fork_id").distinct().join(anc, "fork_id", "left").join(wm, "fork_id", "left").join(top, "fork_id", "left")
    below = F.col("watermark_number").isNotNull() & (F.col("_top").isNull() | (F.col("_top") < F.col("watermark_number")))
    outcome = (
        F.when(F.col("ancestor_number").isNotNull(), "ancestor").when(below, "finalized").otherwise("unrecoverable")
    )
    return j.select(
        "fork_id",
        outcome.alias("outcome"),
        F.when(F.col("ancestor_number").isNotNull(), F.col("ancestor_number"))
        .when(below, F.col("watermark_number")).alias("cursor_number"),
        F.when(F.col("ancestor_number").isNotNull(), F.col("ancestor_hash"))
        .when(below, F.col("watermark_hash")).alias("cursor_hash"),
    )


def rollback_rows(logs: DataFrame, rollbacks: DataFrame, width: int = SEQ_BUCKET) -> tuple[DataFrame, DataFrame]:
    """(per-rollback report of removed and remaining rows, surviving rows).

    ``removed`` counts each row once per rollback that voids it; ``remaining``
    counts the stream's rows voided by none.  Rows are first counted per
    delivery (stream, seq, block), so the pairing works on deliveries, not rows.
    """
    per_delivery = logs.groupBy("stream_id", "seq", "block_number").agg(F.count(F.lit(1)).alias("_n"))
    pairs = rollback_pairs(per_delivery, rollbacks, width)
    removed = pairs.groupBy("stream_id", F.col("rb_seq").alias("seq")).agg(F.sum("_n").alias("removed"))
    surviving = drop_void(logs, rollbacks)
    remaining = surviving.groupBy("stream_id").agg(F.count(F.lit(1)).alias("remaining"))
    rb = rollbacks.dropDuplicates(["stream_id", "seq"])
    report = (
        rb.join(removed, ["stream_id", "seq"], "left")
        .join(remaining, "stream_id", "left")
        .select(
            "stream_id", "seq", "safe_block",
            F.coalesce("removed", F.lit(0).cast("bigint")).alias("removed"),
            F.coalesce("remaining", F.lit(0).cast("bigint")).alias("remaining"),
        )
    )
    return report, surviving


def cancelling_rows(rows: DataFrame, rollbacks: DataFrame) -> DataFrame:
    """For a signed-row sink: one ``sign = -1`` copy of every row voided by rollbacks, however many void it."""
    pairs = rollback_pairs(rows, rollbacks)
    first = first_void(pairs).withColumnRenamed("first_rb_seq", "rb_seq")
    own = pairs.join(first, ["stream_id", "seq", "block_number", "rb_seq"], "left_semi")
    return own.drop("rb_seq", "safe_block").withColumn("sign", F.lit(-1))


def reorg_report(headers: DataFrame, logs: DataFrame, rollbacks: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """Per rollback: depth, orphaned logs and the first and last orphaned block.

    A block version counts for the first rollback that voids it only.
    """
    h = headers.select("stream_id", "seq", "block_number", "block_hash")
    pairs = rollback_pairs(h, rollbacks, width)
    fv = first_void(pairs)
    own = pairs.join(fv, ["stream_id", "seq", "block_number"]).where(F.col("rb_seq") == F.col("first_rb_seq"))
    blocks = own.groupBy("stream_id", "rb_seq").agg(
        F.count_distinct("block_number").alias("depth"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    versions = broadcast_if_small(own.select("stream_id", "seq", "block_number", "block_hash", "rb_seq"))
    lg = logs.select("stream_id", "seq", "block_number", "block_hash", "log_index").join(
        versions, ["stream_id", "seq", "block_number", "block_hash"]
    )
    nlogs = lg.select("stream_id", "rb_seq", "block_number", "block_hash", "log_index").distinct().groupBy(
        "stream_id", "rb_seq"
    ).agg(F.count(F.lit(1)).alias("orphaned_logs"))
    rb = rollbacks.dropDuplicates(["stream_id", "seq"]).select("stream_id", F.col("seq").alias("rb_seq"), "safe_block")
    return (
        rb.join(blocks, ["stream_id", "rb_seq"], "left")
        .join(nlogs, ["stream_id", "rb_seq"], "left")
        .select(
            "stream_id", F.col("rb_seq").alias("seq"), "safe_block",
            F.coalesce("depth", F.lit(0).cast("bigint")).alias("depth"),
            F.coalesce("orphaned_logs", F.lit(0).cast("bigint")).alias("orphaned_logs"),
            "first_block", "last_block",
        )
    )
