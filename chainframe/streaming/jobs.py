"""Streaming jobs over a landed delivery feed.

Each job is a ``foreachBatch`` function over the log stream that writes
append-only tables partitioned by ``batch_id`` and a progress row last, plus a
reader that gives the table as of the last recorded batch, with rows voided
by rollbacks excluded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import wide
from ..operators import ledger as L
from ..operators import sinks
from ..operators.canonical import LOG_IDENTITY, drop_void, once_per_log, void_lookup
from ..operators.transfers import TRANSFER_COLUMNS, decode_two_party, two_party_rejects, valid_two_party
from ..session import broadcast_if_small
from ..sources.tables import SCHEMAS
from . import feed as FD

N = wide.N_LIMBS
PROGRESS_SCHEMA = "streams array<struct<stream_id: string, max_seq: bigint, max_block: bigint>>"


class Tables:
    """Paths of one job's output tables below ``out``."""

    def __init__(self, out: str):
        self.out = out

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.out, name)


def _progress(spark, t: Tables) -> DataFrame:
    return FD.read_table_or_empty(spark, t.progress, PROGRESS_SCHEMA)


def _write_progress(batch: DataFrame, t: Tables, batch_id: int) -> None:
    """One row per batch: how far it got on each stream."""
    p = batch.groupBy("stream_id").agg(F.max("seq").alias("max_seq"), F.max("block_number").alias("max_block"))
    FD.write_batch(p.agg(F.collect_list(F.struct("stream_id", "max_seq", "max_block")).alias("streams")), t.progress, batch_id)


def _seen_seq(spark, batch: DataFrame, t: Tables) -> DataFrame:
    prev = _progress(spark, t).select(F.inline("streams")).groupBy("stream_id").agg(F.max("max_seq").alias("_max_seq"))
    return FD.max_seq_per_stream(batch, prev)


def follow(spark: SparkSession, feed: str, t: Tables, process, max_files_per_trigger: int = 1) -> None:
    """Hand everything landed to ``process(logs, rollbacks, batch_id)``, and record each batch's progress last."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            logs = batch.where("is_log").drop("is_log", "safe_block")
            process(logs, batch.where("not is_log").select("stream_id", "seq", "safe_block"), batch_id)
            _write_progress(batch, t, batch_id)
        finally:
            batch.unpersist()
            spark.catalog.refreshByPath(t.out)  # frames that a caller has cached see the new batch

    FD.run_to_end(FD.read_deliveries(spark, feed, max_files_per_trigger), each, t.checkpoint)


# ---------------------------------------------------------------------------
# Transfers to a table (append per batch, quarantine, progress)


def transfers_batch(t: Tables):
    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        rejects = two_party_rejects(logs).select(
            "stream_id", "seq", "block_number", "block_hash", "log_index", "address", "topics", "data", "reason"
        )
        FD.write_batch(rejects, t.quarantine, batch_id)
        rows = decode_two_party(valid_two_party(logs)).select("stream_id", "seq", "block_hash", *TRANSFER_COLUMNS)
        FD.write_batch(rows, t.transfers, batch_id)

    return process


def read_transfers(spark: SparkSession, feed: str, t: Tables) -> DataFrame:
    """The transfer table as readers see it: committed batches, rollbacks applied, each log once."""
    rows = sinks.read_committed(spark.read.parquet(t.transfers), _progress(spark, t))
    rb = FD.known_rollbacks(spark, feed)
    return once_per_log(drop_void(rows, rb))


def stream_transfers(spark: SparkSession, feed: str, out: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Follow the feed, decode ERC-20 transfers, quarantine misfits, append per batch; return the read view."""
    t = Tables(out)
    follow(spark, feed, t, transfers_batch(t), max_files_per_trigger)
    return read_transfers(spark, feed, t)


def last_batch(spark: SparkSession, out: str) -> int | None:
    """The last recorded batch of the job that writes to ``out``."""
    return _progress(spark, Tables(out)).agg(F.max("batch_id")).first()[0]


def fork_effect(spark: SparkSession, feed: str, out: str, before: int | None) -> DataFrame:
    """Per token: the transfers stored up to batch ``before``, how many of them forks have undone since, and those that count now.

    The early figures hold every transfer, as they were when no fork was known.  Stored rows tell both times apart, so nothing
    has to be saved in between.
    """
    t = Tables(out)
    rows = drop_void(sinks.read_committed(spark.read.parquet(t.transfers), _progress(spark, t)), FD.known_rollbacks(spark, feed), keep_flag=True)
    once = rows.groupBy("token_address", *LOG_IDENTITY).agg(
        F.min_by("amount", "seq").alias("amount"), F.max(F.col("batch_id") <= F.lit(-1 if before is None else before)).alias("early"), F.max(~F.col("void")).alias("live")
    ).where("early or live")
    return once.groupBy("token_address").agg(
        F.count_if("early").alias("early_transfers"), wide.sum_decimal_text("if(early, amount, '0')").alias("early_volume"),
        F.count_if(F.expr("early and not live")).alias("undone_transfers"),
        F.count_if("live").alias("transfers"), wide.sum_decimal_text("if(live, amount, '0')").alias("volume"),
    )


# ---------------------------------------------------------------------------
# Raw blocks from a start block or the head


def resolve_start(spark: SparkSession, feed: str, t: Tables, start) -> int:
    """The start block; ``'latest'`` is the highest block landed when the job first starts, stored once."""
    try:
        return spark.read.parquet(t.start).first()["start"]
    except Exception as e:  # first start: nothing stored yet
        if "PATH_NOT_FOUND" not in str(e):
            raise
    if start == "latest":
        value = spark.read.schema(SCHEMAS["evm_logs"]).parquet(FD.logs_dir(feed)).agg(F.max("block_number")).first()[0]
    else:
        value = int(start)
    spark.createDataFrame([(value,)], "start bigint").write.mode("overwrite").parquet(t.start)
    return value


def _check_no_gap(spark, feed_headers: DataFrame | None, batch: DataFrame, t: Tables) -> None:
    """Fail when delivery numbers up to this batch skip a value on a stream."""
    if feed_headers is None:
        return
    seen = _seen_seq(spark, batch, t)
    seqs = feed_headers.select("stream_id", "seq").join(F.broadcast(seen), "stream_id").where(
        F.col("seq") <= F.col("_max_seq")
    )
    gaps = seqs.groupBy("stream_id").agg(
        F.count_distinct("seq").alias("n"), F.max("seq").alias("hi"), F.min("seq").alias("lo")
    ).where((F.col("hi") - F.col("lo") + 1 != F.col("n")) | (F.col("lo") != 1))
    if gaps.limit(1).count():
        raise RuntimeError("gap in delivery numbers: " + str(gaps.limit(5).collect()))


def blocks_batch(spark: SparkSession, t: Tables, start: int, deliveries: DataFrame | None):
    cols = ["stream_id", "seq", "block_number", "block_hash", "transaction_index", "log_index", "address", "topics", "data"]

    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        _check_no_gap(spark, deliveries, logs, t)
        FD.write_batch(logs.where(F.col("block_number") >= start).select(*cols), t.blocks, batch_id)

    return process


def stream_blocks(spark: SparkSession, feed: str, out: str, start="latest", max_files_per_trigger: int = 1) -> DataFrame:
    """Append landed logs from ``start`` (a block or 'latest') to a table, in delivery order.

    Delivery numbers are checked against the landed headers and rollbacks
    (``headers/`` beside ``logs/``), which also number blocks without logs.
    """
    t = Tables(out)
    first = resolve_start(spark, feed, t, start)
    headers = FD.read_landed(spark, feed, "headers", "block_headers").select("stream_id", "seq")
    deliveries = None
    if not headers.isEmpty():  # else there is nothing to check the numbers against
        deliveries = headers.unionByName(FD.known_rollbacks(spark, feed).select("stream_id", "seq"))
    follow(spark, feed, t, blocks_batch(spark, t, first, deliveries), max_files_per_trigger)
    return sinks.read_committed(spark.read.parquet(t.blocks), _progress(spark, t))


# ---------------------------------------------------------------------------
# Ledger state: balance history, account totals, send-count upserts


LEG_SCHEMA = (
    "token_address string, address string, block_number bigint, transaction_index int, log_index int, leg int, "
    "stream_id string, seq bigint, block_hash string, " + ", ".join(f"d{j} bigint" for j in range(N))
)


def _limbs(prefix: str) -> str:
    return "array(" + ", ".join(f"{prefix}{j}" for j in range(N)) + ")"


def ledger_batch(spark: SparkSession, feed: str, t: Tables, bucket_blocks: int = 1000, history: bool = True):
    """Per batch: store its surviving legs, and rewrite what they and the batch's rollbacks change.

    A key changes from the first block on where it gains or loses a leg.  Its balance opens with the stored
    legs before that block, and its later history is written again, so neither the order in which streams
    deliver nor the size of batches matters.  Every delivery of a leg is stored: when a
    rollback voids one stream's copy, another's still counts.

    With ``history`` off only totals are kept; then chain order within a block
    is not needed and a transfer without transaction_index does not fail.
    """
    spot = [*L.KEY, *L.POSITION, "leg"]

    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        rb = FD.known_rollbacks(spark, feed).persist()
        voids = void_lookup(rb)
        stored = FD.read_table_or_empty(spark, t.legs, LEG_SCHEMA)
        stored = (sinks.read_committed(stored, _progress(spark, t)) if batch_id > 0 else stored.limit(0)).drop("batch_id")
        transfers = decode_two_party(valid_two_party(logs)).select(
            "stream_id", "seq", "block_number", "block_hash", "transaction_index", "log_index",
            "token_address", "from_address", "to_address", "amount_limbs",
        )
        transfers = drop_void(transfers, rb, lookup=voids)
        new = L.legs(transfers, require_tx_index=history, extra=("stream_id", "seq", "block_hash")).select(
            *spot, "stream_id", "seq", "block_hash", *[F.col("delta_limbs")[j].alias(f"d{j}") for j in range(N)]
        ).persist()
        FD.write_batch(new, t.legs, batch_id)

        flagged = stored.withColumn("void", F.lit(False)) if rollbacks.isEmpty() else drop_void(stored, rollbacks, keep_flag=True)
        lost = flagged.where("void").drop("void")
        changed = new.select(*L.KEY, "block_number").unionByName(lost.select(*L.KEY, "block_number"))
        changed = changed.groupBy(*L.KEY).agg(F.min("block_number").alias("from_block")).persist()
        live = drop_void(stored, rb, lookup=voids).unionByName(new).join(changed, L.KEY)
        live = once_per_log(live, [*LOG_IDENTITY, "leg"]).persist()
        if history:
            opening = live.where("block_number < from_block").groupBy(*L.KEY).agg(*[F.sum(f"d{j}").alias(f"_t{j}") for j in range(N)])
            later = live.where("block_number >= from_block").withColumn("delta_limbs", F.expr(_limbs("d")))
            rows = L.balance_history(later, bucket_blocks, opening=opening).select(*spot, "new_balance")
            # A leg that is gone gets a row without a balance.
            gone = lost.select(*spot).distinct().join(later, spot, "left_anti").withColumn("new_balance", F.lit(None).cast("string"))
            FD.write_batch(rows.unionByName(gone), t.history, batch_id)

        sums = live.groupBy(*L.KEY).agg(
            *[F.sum(f"d{j}").alias(f"s{j}") for j in range(N)],
            F.count(F.when(F.col("leg") == 0, 1)).alias("send_count"),
            F.max(F.when(F.col("leg") == 0, F.col("block_number"))).alias("last_block"),
        )
        # A key without legs has no sums, and so no balance.
        totals = wide.with_decimal_text(changed.join(sums, L.KEY, "left"), [f"s{j}" for j in range(N)], "balance").select(
            *L.KEY,
            "balance",
            F.coalesce("send_count", F.lit(0).cast("bigint")).alias("send_count"),
            "last_block",
            F.col("s0").isNull().alias("deleted"),
        )
        FD.write_batch(totals, t.totals, batch_id)
        for held in (live, changed, new, rb):
            held.unpersist()

    return process


def run_ledger(
    spark: SparkSession, feed: str, out: str, max_files_per_trigger: int = 1, history: bool = True
) -> Tables:
    """Run the ledger stream over everything landed; ``history`` off keeps totals only."""
    t = Tables(out)
    follow(spark, feed, t, ledger_batch(spark, feed, t, history=history), max_files_per_trigger)
    return t


def read_history(spark: SparkSession, t: Tables) -> DataFrame:
    """Balance history as of the last batch: the row written last for each leg that still counts."""
    rows = sinks.read_committed(spark.read.parquet(t.history), _progress(spark, t))
    latest = sinks.latest_by_key(rows, [*L.KEY, *L.POSITION, "leg"], ["batch_id"])
    return latest.where("new_balance is not null").drop("batch_id")


def read_totals(spark: SparkSession, t: Tables) -> DataFrame:
    """Latest totals per key (last write wins by batch); keys left without legs are gone."""
    rows = sinks.read_committed(spark.read.parquet(t.totals), _progress(spark, t))
    latest = sinks.latest_by_key(rows, L.KEY, ["batch_id"])
    return latest.where(~F.col("deleted")).select(*L.KEY, "balance", "send_count", "last_block")


# ---------------------------------------------------------------------------
# Rolling volume per block batch


SUM_SCHEMA = "token_address string, block_number bigint, block_hash string, stream_id string, seq bigint, " + ", ".join(
    f"_s{j} bigint" for j in range(N)
)
LOG_SCHEMA = "stream_id string, seq bigint, block_hash string, log_index int"


def volume_batch(spark: SparkSession, feed: str, t: Tables, lookback: int):
    """Per batch: store sums per block and delivery, then the volumes of the changed tokens, at each block where they change.

    A volume changes at a block with transfers, and again when that block leaves the window.  From a token's first new or
    voided block on, these places replace what was written for it before.  So the table grows with the transfers, not with
    tokens times block batches, and a token without news costs nothing.
    """

    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        rb = FD.known_rollbacks(spark, feed).persist()
        voids = void_lookup(rb)
        delivery = ["stream_id", "seq", "block_hash", "log_index"]
        transfers = decode_two_party(valid_two_party(logs)).select(*delivery, "block_number", "token_address", "amount_limbs").dropDuplicates(delivery)
        if batch_id > 0:  # rows of a delivery that comes again in a later file
            seen = FD.read_table_or_empty(spark, t.seen, LOG_SCHEMA).where(F.col("batch_id") < batch_id)
            transfers = transfers.join(seen.select(*delivery), delivery, "left_anti")
        transfers = transfers.persist()
        FD.write_batch(transfers.select(*delivery), t.seen, batch_id)
        block = ["token_address", "block_number", "block_hash"]
        sums = transfers.groupBy(*block, "stream_id", "seq").agg(*wide.sum_limbs_aggs("amount_limbs", "_s"))
        FD.write_batch(sums, t.block_sums, batch_id)
        FD.write_batch(logs.select("block_number").distinct(), t.blocks, batch_id)

        stored = FD.read_table_or_empty(spark, t.block_sums, SUM_SCHEMA).where(F.col("batch_id") <= batch_id)
        changed = transfers.select("token_address", "block_number")
        if not rollbacks.isEmpty():
            lost = drop_void(stored, rollbacks, keep_flag=True).where("void")
            changed = changed.unionByName(lost.select("token_address", "block_number"))
        changed = changed.groupBy("token_address").agg(F.min("block_number").alias("from_block")).persist()
        live = drop_void(stored, rb, lookup=voids).join(changed, "token_address")
        # A delivery's sum may lie in several batches; of several deliveries of one block, the first counts.
        parts = [F.sum(f"_s{j}").alias(f"_s{j}") for j in range(N)]
        once = live.where(F.col("block_number") > F.col("from_block") - lookback).groupBy(*block, "stream_id", "seq", "from_block").agg(*parts)
        once = once_per_log(once, block).withColumn("amount_limbs", F.expr(_limbs("_s"))).persist()
        places = once.select("token_address", "from_block", F.explode(F.array("block_number", F.col("block_number") + lookback)).alias("block_number"))
        places = places.where("block_number >= from_block").drop("from_block")
        places = places.unionByName(changed.select("token_address", F.col("from_block").alias("block_number"))).distinct()
        volumes = L.rolling_volume(once.select("token_address", "block_number", "amount_limbs"), lookback, report=places)
        # Before its first surviving transfer a token has no volume, not even zero.
        first = live.groupBy("token_address").agg(F.min("block_number").alias("first"))
        volume = F.when(F.col("block_number") >= F.col("first"), F.col("rolling_volume")).alias("rolling_volume")
        FD.write_batch(volumes.join(first, "token_address", "left").select("token_address", "block_number", volume), t.volume, batch_id)
        for held in (once, changed, transfers, rb):
            held.unpersist()

    return process


def read_volumes(spark: SparkSession, t: Tables, batch_blocks: int) -> DataFrame:
    """The volume of each token at the last block of every block batch from its first surviving transfer on."""
    progress = _progress(spark, t)
    group = F.expr(f"block_number div {batch_blocks}")
    heads = sinks.read_committed(spark.read.parquet(t.blocks), progress).groupBy(group.alias("group_id")).agg(F.max("block_number").alias("head"))
    heads = broadcast_if_small(heads.persist())
    last = heads.agg(F.max("group_id")).first()[0]

    rows = sinks.read_committed(spark.read.parquet(t.volume), progress)
    later = Window.partitionBy("token_address").orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    written = rows.groupBy("token_address", "batch_id").agg(F.min("block_number").alias("start"))
    written = written.select("token_address", "batch_id", F.min("start").over(later).alias("replaced_from"))
    rows = rows.join(written, ["token_address", "batch_id"]).where("replaced_from is null or block_number < replaced_from")

    # A change shows at the end of its own block batch, or of the next one if it comes after the last block there.
    rows = rows.withColumn("group_id", group).join(heads, "group_id", "left")
    since = F.when(F.col("block_number") <= F.col("head"), F.col("group_id")).otherwise(F.col("group_id") + 1)
    rows = rows.groupBy("token_address", since.alias("since")).agg(F.max_by("rolling_volume", "block_number").alias("rolling_volume"))
    rows = rows.where(F.col("since") <= F.lit(last))
    until = F.lead("since", 1, None).over(Window.partitionBy("token_address").orderBy("since"))
    rows = rows.withColumn("until", F.coalesce(until - 1, F.lit(last))).where("rolling_volume is not null")
    # Few rows stand for many here: they are dealt out evenly before they are filled in.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.select("token_address", "rolling_volume", F.explode(F.sequence("since", "until")).alias("group_id")).join(heads, "group_id")
    return rows.select("token_address", F.col("group_id").alias("batch_id"), F.col("head").alias("block_number"), "rolling_volume")


def stream_rolling_volume(
    spark: SparkSession, feed: str, out: str, lookback: int = 14400, batch_blocks: int = 100, max_files_per_trigger: int = 1
) -> DataFrame:
    """Rolling volume per token at each block batch's last block, also where the token has no transfer."""
    t = Tables(out)
    follow(spark, feed, t, volume_batch(spark, feed, t, lookback), max_files_per_trigger)
    return read_volumes(spark, t, batch_blocks)


# ---------------------------------------------------------------------------
# User hooks


def run_sink(spark: SparkSession, feed: str, out: str, on_batch, on_fork=None, max_files_per_trigger: int = 1) -> Tables:
    """Hand each batch's rollbacks to ``on_fork(rows, batch_id)``, then its logs to ``on_batch(rows, batch_id)``."""
    t = Tables(out)

    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        if on_fork is not None:
            on_fork(rollbacks, batch_id)
        on_batch(logs, batch_id)

    follow(spark, feed, t, process, max_files_per_trigger)
    return t
