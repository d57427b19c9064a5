"""Account totals over a stream, with state that doesn't grow with the chain's history.

Transfers of finalized blocks can't be undone, so they are folded into one row per key; only transfers above finality are
kept by themselves.  Each batch appends what it adds to both tables, and every REWRITE-th batch writes them anew, which drops
the folded ones.  A batch therefore reads one row per key and the transfers above finality, however long the stream has run.

Finality is taken up with the next batch.  A block version's logs land in one file; copies of a folded block are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wide
from ..functions.hexcodec import ZERO_ADDRESS
from ..operators import ledger as L
from ..operators import sinks
from ..operators.canonical import drop_void, once_per_log, void_lookup
from ..operators.transfers import decode_two_party, valid_two_party
from . import feed as FD
from . import jobs as J

#: Every so many batches the state is written anew.
REWRITE = 8
BLOCK = ["block_number", "block_hash"]
_PARTS = [f"d{j}" for j in range(wide.N_LIMBS)]
_TRANSFER = ["stream_id", "seq", *BLOCK, "log_index", "token_address", "from_address", "to_address"]
FINAL_SCHEMA = "token_address string, address string, " + ", ".join(f"{d} bigint" for d in _PARTS) + ", sends bigint, last_block bigint"
PENDING_SCHEMA = (
    "stream_id string, seq bigint, block_number bigint, block_hash string, log_index int, token_address string, from_address string, "
    "to_address string, " + ", ".join(f"{d} bigint" for d in _PARTS)
)
FOLDED_SCHEMA = "block_number bigint, block_hash string, stream_id string, seq bigint"


def _current(table: DataFrame, batch_id: int) -> DataFrame:
    """The state before ``batch_id``: all that was written since the state was last written anew."""
    first = max(batch_id - 1, 0) // REWRITE * REWRITE
    return table.where(F.col("batch_id").between(first, batch_id - 1)).drop("batch_id")


def _state(spark: SparkSession, t: J.Tables, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Sums of folded transfers, and the transfers above finality with the copies that several streams delivered."""
    final = _current(FD.read_table_or_empty(spark, t.final, FINAL_SCHEMA), batch_id)
    pending = _current(FD.read_table_or_empty(spark, t.pending, PENDING_SCHEMA), batch_id)
    return final, pending.join(_folded(spark, t, batch_id), BLOCK, "left_anti")


def _folded(spark: SparkSession, t: J.Tables, batch_id: int) -> DataFrame:
    return FD.read_table_or_empty(spark, t.folded, FOLDED_SCHEMA).where(F.col("batch_id") < batch_id)


def _added(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in (*_PARTS, "sends")]
    return rows.groupBy(*L.KEY).agg(*sums, F.max("last_block").alias("last_block"))


def _with_amount(df: DataFrame, out: str) -> DataFrame:
    return wide.with_decimal_text(df, [f"coalesce({d}, 0L)" for d in _PARTS], out)


def _legs(transfers: DataFrame) -> DataFrame:
    """Both sides of each transfer, debits with negative parts; zero-address sides dropped."""
    sides = F.inline(F.expr("array(struct(0 as leg, from_address as address, -1L as sign), struct(1 as leg, to_address as address, 1L as sign))"))
    legs = transfers.select("*", sides).where(F.col("address") != ZERO_ADDRESS)
    return legs.withColumns({d: F.col(d) * F.col("sign") for d in _PARTS}).drop("sign", "from_address", "to_address")


def _per_key(rows: DataFrame) -> DataFrame:
    """One row per key: whether it changed, the sums of its rows that count, and as ``final_...`` of those that are final."""
    def sums(which: Column, prefix: str = "") -> list[Column]:
        added = [F.sum(F.when(which, F.col(c)).otherwise(0)).alias(prefix + c) for c in (*_PARTS, "sends")]
        return [*added, F.max(F.when(which, F.col("last_block"))).alias(f"{prefix}last_block"), F.count_if(which).alias(f"{prefix}rows")]

    return rows.groupBy(*L.KEY).agg(F.max("changed").alias("changed"), *sums(F.col("counts")), *sums(F.col("final"), "final_"))


def totals_batch(spark: SparkSession, feed: str, t: J.Tables):
    """Per batch: fold what is final by now, keep the rest, and write the totals of the keys that changed.

    The batch's transfers are written to a table of their own first and read back from there, so that they are decoded once for all
    tables.  Copies are removed before a transfer is split into its two sides.  What a key holds, and what of it is final, is then
    added up once.
    """
    stored = [*_TRANSFER, *_PARTS]
    sums = [*_PARTS, "sends", "last_block"]

    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        voids = void_lookup(FD.known_rollbacks(spark, feed))
        forks = None if rollbacks.isEmpty() else void_lookup(rollbacks)
        if forks and not drop_void(_folded(spark, t, batch_id), None, keep_flag=True, lookup=forks).where("void").isEmpty():
            raise RuntimeError("a rollback reaches below the finalized block")
        final, pending = _state(spark, t, batch_id)
        fresh = drop_void(valid_two_party(logs), None, lookup=voids).join(_folded(spark, t, batch_id), BLOCK, "left_anti")
        transfers = decode_two_party(fresh).where((F.col("from_address") != ZERO_ADDRESS) | (F.col("to_address") != ZERO_ADDRESS))
        transfers = transfers.select(*_TRANSFER, *[F.col("amount_limbs")[j].alias(d) for j, d in enumerate(_PARTS)])
        new = FD.write_and_read(transfers, t.new)
        held = drop_void(pending, None, lookup=voids).select(*stored, F.lit(False).alias("fresh"))
        held = held.unionByName(new.select(*stored, F.lit(True).alias("fresh")))

        heads = F.broadcast(FD.finalized_heads(spark, feed))  # one row per stream
        done = held.join(heads, "stream_id").where("block_number <= watermark")
        done = done.groupBy(*BLOCK, "stream_id").agg(F.min("seq").alias("seq"))  # a few rows per block are left to compare
        done = done.groupBy(*BLOCK).agg(F.min(F.struct("stream_id", "seq")).alias("by")).select(*BLOCK, "by.*")
        done = FD.write_and_read(done, t.folded, batch_id)

        anew = batch_id % REWRITE == 0
        sent = F.col("leg") == 0
        legs = _legs(once_per_log(held).join(done.select(*BLOCK, F.lit(True).alias("done")), BLOCK, "left"))
        rows = legs.select(
            *L.KEY, *_PARTS, sent.cast("bigint").alias("sends"), F.when(sent, F.col("block_number")).alias("last_block"),
            F.col("fresh").alias("changed"), F.lit(True).alias("counts"), F.coalesce("done", F.lit(False)).alias("final"),
        ).unionByName(final.select(*L.KEY, *sums, F.lit(False).alias("changed"), F.lit(True).alias("counts"), F.lit(anew).alias("final")))
        if forks:
            lost = _legs(drop_void(pending, None, keep_flag=True, lookup=forks).where("void"))
            gone = {"changed": F.lit(True), "counts": F.lit(False), "final": F.lit(False)}
            rows = rows.unionByName(lost.select(*L.KEY).distinct().withColumns(gone), allowMissingColumns=True)
        keyed = _per_key(rows).where("changed or final_rows > 0").persist()
        FD.write_batch(keyed.where("final_rows > 0").select(*L.KEY, *[F.col(f"final_{c}").alias(c) for c in sums]), t.final, batch_id)
        FD.write_batch((held if anew else new).select(*stored).join(done, BLOCK, "left_anti"), t.pending, batch_id)

        totals = keyed.where("changed").withColumn("deleted", F.col("rows") == 0)
        FD.write_batch(_with_amount(totals, "balance").select(*L.KEY, "balance", "deleted"), t.balances, batch_id)
        FD.write_batch(totals.select(*L.KEY, F.col("sends").alias("send_count"), "last_block", "deleted"), t.send_counts, batch_id)
        keyed.unpersist()

    return process


def run_totals(spark: SparkSession, feed: str, out: str, max_files_per_trigger: int = 1) -> J.Tables:
    """Keep balances and send counts over everything landed; a transfer needs no transaction index."""
    t = J.Tables(out)
    J.follow(spark, feed, t, totals_batch(spark, feed, t), max_files_per_trigger)
    return t


def read_latest(spark: SparkSession, t: J.Tables, table: str) -> DataFrame:
    """``balances`` or ``send_counts`` as of the last recorded batch; keys left without legs are gone."""
    rows = sinks.read_committed(spark.read.parquet(getattr(t, table)), J._progress(spark, t))
    return sinks.latest_by_key(rows, L.KEY, ["batch_id"]).where("not deleted").drop("deleted", "batch_id")


def read_compact(spark: SparkSession, feed: str, t: J.Tables) -> DataFrame:
    """The ledger's state: per key its finalized balance, the change above finality and the number of blocks in that."""
    last = J._progress(spark, t).agg(F.max("batch_id")).first()[0]
    final, pending = _state(spark, t, -1 if last is None else last + 1)
    pending = _legs(once_per_log(drop_void(pending, FD.known_rollbacks(spark, feed))))
    settled = _with_amount(_added(final), "finalized_balance").select(*L.KEY, "finalized_balance")
    sums = [F.sum(d).alias(d) for d in _PARTS]
    open_ = pending.groupBy(*L.KEY).agg(*sums, F.count_distinct("block_number").alias("pending_blocks"))
    both = settled.join(_with_amount(open_, "pending_change").select(*L.KEY, "pending_change", "pending_blocks"), L.KEY, "full")
    return both.na.fill("0", ["finalized_balance", "pending_change"]).na.fill(0, ["pending_blocks"]).select(*L.KEY, "finalized_balance", "pending_change", "pending_blocks")
