"""Swaps of a factory's pools, followed from the feed while the factory goes on creating pools.

A pool's creation may land after its swaps, and a fork may undo either.  So a batch stores decoded creations and
swaps as they were delivered, at a cost that depends on the batch alone, and the reader decides which of them
count: swaps wait in the table until their pool is known, and stop counting when its creation is rolled back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts.evm import V3_FACTORY_ETHEREUM, V3_POOL_CREATED, V3_SWAP
from ..operators import sinks
from ..operators.canonical import drop_void, once_per_log, void_lookup
from ..operators.evm_decode import decode_logs
from . import feed as FD
from . import jobs as J

DELIVERY = ["stream_id", "seq", "block_number", "block_hash", "transaction_index", "log_index"]
TRADE_COLUMNS = [
    "block_number", "transaction_index", "log_index", "block_time", "transaction_hash", "pool",
    "token0", "token1", "fee", "sender", "recipient", "amount0", "amount1", "tick",
]


def busiest_factory(logs: DataFrame, rollbacks: DataFrame) -> str:
    """The address with the most surviving pool creations, of equal ones the lowest; the main factory where there are none."""
    created = decode_logs(logs, (V3_POOL_CREATED,), keep=DELIVERY).rows.drop("fields", "event")
    counts = once_per_log(drop_void(created, rollbacks)).groupBy("contract").count()
    row = counts.orderBy(F.desc("count"), "contract").first()
    return row["contract"] if row else V3_FACTORY_ETHEREUM


def settle_factory(spark: SparkSession, feed: str, t: J.Tables, factory: str | None) -> str:
    """The factory to follow, stored at the first start so that restarts keep to it."""
    try:
        stored = spark.read.parquet(t.factory).first()["factory"]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = (factory or busiest_factory(FD.read_landed(spark, feed, "logs", "evm_logs"), FD.known_rollbacks(spark, feed))).lower()
        spark.createDataFrame([(stored,)], "factory string").coalesce(1).write.parquet(t.factory)
    if factory and factory.lower() != stored:
        raise ValueError(f"these tables follow the factory {stored}")
    return stored


def trades_batch(t: J.Tables, factory: str):
    """Per batch: the factory's creations, the swaps of all pools, and malformed logs of both kinds with the reason."""

    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        created = decode_logs(logs.where(F.lower("address") == factory), (V3_POOL_CREATED,), keep=DELIVERY)
        swapped = decode_logs(logs, (V3_SWAP,), keep=[*DELIVERY, "block_time", "transaction_hash"])
        f = F.col("fields")
        pools = created.rows.select(*DELIVERY, f["pool"].alias("pool"), f["token0"].alias("token0"), f["token1"].alias("token1"), f["fee"].cast("int").alias("fee"))
        swaps = swapped.rows.select(
            *DELIVERY, "block_time", "transaction_hash", F.col("contract").alias("pool"),
            *[f[c].alias(c) for c in ("sender", "recipient", "amount0", "amount1")], f["tick"].cast("int").alias("tick"),
        )
        FD.write_batch(created.rejects.unionByName(swapped.rejects.drop("block_time", "transaction_hash")), t.quarantine, batch_id)
        FD.write_batch(pools, t.pools, batch_id)
        FD.write_batch(swaps, t.swaps, batch_id)

    return process


def read_pools(spark: SparkSession, t: J.Tables, voids: tuple[DataFrame, int]) -> DataFrame:
    """The registry: each pool's earliest surviving creation, with its place as ``created``."""
    rows = drop_void(sinks.read_committed(spark.read.parquet(t.pools), J._progress(spark, t)), None, lookup=voids)
    place = F.struct("block_number", "log_index")
    first = F.min(F.struct(place.alias("created"), "block_hash", "token0", "token1", "fee"))
    return rows.groupBy("pool").agg(first.alias("first")).select("pool", "first.created", "first.token0", "first.token1", "first.fee")


def read_trades(spark: SparkSession, feed: str, t: J.Tables) -> DataFrame:
    """Surviving swaps, each once, that come after the creation of their pool by the factory."""
    voids = void_lookup(FD.known_rollbacks(spark, feed))
    swaps = drop_void(sinks.read_committed(spark.read.parquet(t.swaps), J._progress(spark, t)), None, lookup=voids)
    # Joined before copies are removed, so that only the factory's swaps are grouped.
    known = swaps.join(read_pools(spark, t, voids), "pool").where(F.struct("block_number", "log_index") > F.col("created"))
    return once_per_log(known.drop("created", "batch_id")).select(*TRADE_COLUMNS)


def stream_pool_trades(spark: SparkSession, feed: str, out: str, factory: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Follow everything landed and return the trades of the factory's pools.

    The default factory is the one with the most creations landed at the first start.  Called again with the same ``out``,
    the job goes on where it stopped.
    """
    t = J.Tables(out)
    J.follow(spark, feed, t, trades_batch(t, settle_factory(spark, feed, t, factory)), max_files_per_trigger)
    return read_trades(spark, feed, t)
