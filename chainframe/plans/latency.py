"""Block arrival latency: the main feed against each RPC endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quantiles import group_quantiles
from ..sources.tables import Tables


def arrival_delays(feed: DataFrame, rpc: DataFrame) -> DataFrame:
    """One row per (chain, block, url) seen on both sides; the earliest announcement counts.

    ``delay_ms`` is RPC arrival minus feed arrival in whole milliseconds,
    truncated toward zero; negative when the endpoint was first.
    """
    first_rpc = rpc.groupBy("chain", "block_number", "url").agg(F.min("received_at").alias("rpc_received_at"))
    first_feed = feed.groupBy("chain", "block_number").agg(F.min("received_at").alias("feed_received_at"))
    j = first_rpc.join(first_feed, ["chain", "block_number"])
    return j.select(
        "chain", "block_number", "url", "feed_received_at", "rpc_received_at",
        F.expr("(unix_micros(rpc_received_at) - unix_micros(feed_received_at)) div 1000").alias("delay_ms"),
    )


def block_arrival_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per block and RPC endpoint, the delay between feed arrival and the endpoint's announcement."""
    t = Tables(spark, root)
    return arrival_delays(t.feed_arrivals, t.rpc_arrivals)


def latest_latency_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Each endpoint's delay at its highest block, every endpoint with its own value."""
    d = block_arrival_latency(spark, root)
    return d.groupBy("chain", "url").agg(F.max_by(F.struct("block_number", "delay_ms"), "block_number").alias("_l")).select(
        "chain", "url", F.col("_l.block_number").alias("block_number"), F.col("_l.delay_ms").alias("delay_ms")
    )


def endpoint_report(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: blocks announced, missed and ahead of the feed, with the median and 95th percentile delay."""
    t = Tables(spark, root)
    delays = arrival_delays(t.feed_arrivals, t.rpc_arrivals)
    seen = t.rpc_arrivals.groupBy("chain", "url").agg(F.count_distinct("block_number").alias("announced"))
    fed = t.feed_arrivals.groupBy("chain").agg(F.count_distinct("block_number").alias("fed"))
    both = delays.groupBy("chain", "url").agg(
        F.count("*").alias("both"), F.count_if(F.col("rpc_received_at") < F.col("feed_received_at")).alias("ahead")
    )
    quantiles = group_quantiles(delays, ["chain", "url"], "delay_ms", {"median_ms": 50, "p95_ms": 95})
    rows = seen.join(fed, "chain", "left").join(both, ["chain", "url"], "left").join(quantiles, ["chain", "url"], "left").na.fill(0, ["fed", "both", "ahead"])
    return rows.select("chain", "url", "announced", (F.col("fed") - F.col("both")).alias("missed"), "ahead", "median_ms", "p95_ms")


# Reference SQL (DuckDB) for the delays: the same rule stated independently.
BLOCK_ARRIVAL_LATENCY_SQL = """
WITH r AS (SELECT chain, block_number, url, min(received_at) AS rpc_received_at
           FROM rpc_arrivals GROUP BY ALL),
     f AS (SELECT chain, block_number, min(received_at) AS feed_received_at
           FROM feed_arrivals GROUP BY ALL)
SELECT r.chain, r.block_number, r.url, f.feed_received_at, r.rpc_received_at,
       CAST(trunc((epoch_us(r.rpc_received_at) - epoch_us(f.feed_received_at)) / 1000.0) AS BIGINT) AS delay_ms
FROM r JOIN f USING (chain, block_number)
"""

LATEST_LATENCY_BY_ENDPOINT_SQL = """
WITH r AS (SELECT chain, block_number, url, min(received_at) AS rpc_received_at
           FROM rpc_arrivals GROUP BY ALL),
     f AS (SELECT chain, block_number, min(received_at) AS feed_received_at
           FROM feed_arrivals GROUP BY ALL),
     d AS (SELECT r.chain, r.url, r.block_number,
                  CAST(trunc((epoch_us(r.rpc_received_at) - epoch_us(f.feed_received_at)) / 1000.0) AS BIGINT) AS delay_ms
           FROM r JOIN f USING (chain, block_number))
SELECT chain, url, max(block_number) AS block_number, arg_max(delay_ms, block_number) AS delay_ms
FROM d GROUP BY chain, url
"""

ENDPOINT_REPORT_SQL = """
WITH r AS (SELECT chain, url, block_number, min(received_at) AS heard FROM rpc_arrivals GROUP BY ALL),
     f AS (SELECT chain, block_number, min(received_at) AS heard FROM feed_arrivals GROUP BY ALL),
     d AS (SELECT r.*, f.heard AS fed, CAST(trunc((epoch_us(r.heard) - epoch_us(f.heard)) / 1000.0) AS BIGINT) AS delay
           FROM r LEFT JOIN f USING (chain, block_number))
SELECT chain, url, count(*) AS announced,
       (SELECT count(*) FROM f WHERE f.chain = d.chain) - count(fed) AS missed,
       count(*) FILTER (WHERE heard < fed) AS ahead,
       quantile_disc(delay, 0.5) AS median_ms, quantile_disc(delay, 0.95) AS p95_ms
FROM d GROUP BY chain, url
"""
