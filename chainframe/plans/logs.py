"""Log selection and ingest jobs: range scans, field and topic filters, the
canonical log table, the incremental raw extract and chain-ordered storage."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts.evm import ERC20_APPROVAL, ERC20_TRANSFER, V3_SWAP
from ..operators.canonical import drop_void, once_per_log
from ..operators.transfers import TRANSFER_COLUMNS, canonical_transfers
from ..session import fresh_dir
from ..sources import scan
from ..sources.tables import SCHEMAS, Tables
from ..streaming.feed import read_table_or_empty, write_batch

LOG_COLUMNS = [
    "stream_id", "seq", "block_number", "block_hash", "transaction_hash", "transaction_index",
    "log_index", "address", "topic0", "topics", "data",
]


def scan_evm_logs(spark: SparkSession, root: str, from_block: int = 0, to_block=None) -> DataFrame:
    """Logs of an inclusive range (``to`` absent or ``'+n'`` allowed), every delivery kept."""
    return scan.scan_evm_logs(spark, root, from_block, to_block)[0]


def scan_block_headers(spark: SparkSession, root: str, from_block: int = 0, to_block=None) -> DataFrame:
    return scan.scan_evm_logs(spark, root, from_block, to_block)[1]


def resume_from_cursor(spark: SparkSession, root: str, from_block: int = 0, to_block=None, cursor=None) -> DataFrame:
    """Logs after a saved cursor within the original range."""
    return scan.resume_from_cursor(spark, root, from_block, to_block, cursor).select(
        "stream_id", "seq", "block_number", "block_hash", "transaction_index", "log_index", "address", "topics", "data"
    )


SELECTABLE = ["block_time", "transaction_hash", "transaction_index", "log_index", "address", "topics", "data"]


def select_fields(spark: SparkSession, root: str, fields=("log_index", "address", "topics", "data")) -> DataFrame:
    """Only the requested log fields; block number and hash always come first.

    Column pruning reaches the Parquet scan, so unrequested fields are never read.
    """
    bad = [f for f in fields if f not in SELECTABLE]
    if bad:
        raise ValueError(f"unknown fields: {bad}")
    return Tables(spark, root).evm_logs.select("block_number", "block_hash", *fields)


@dataclass(frozen=True)
class LogRequest:
    """One log selection: optional addresses, topic0 list and inclusive block range."""

    topic0s: tuple[str, ...]
    addresses: tuple[str, ...] | None = None
    from_block: int | None = None
    to_block: int | None = None

    def predicate(self) -> F.Column:
        cond = F.lower("topic0").isin([t.lower() for t in self.topic0s])
        if self.addresses is not None:
            cond = cond & F.lower("address").isin([a.lower() for a in self.addresses])
        return cond & scan.log_range(self.from_block, self.to_block)


def filter_logs(
    spark: SparkSession, root: str, topic0s=(ERC20_TRANSFER.topic0,), addresses=None, from_block=None, to_block=None
) -> DataFrame:
    """Logs matching an optional address list, a topic0 list and a block range, case-insensitively."""
    req = LogRequest(tuple(topic0s), tuple(addresses) if addresses is not None else None, from_block, to_block)
    return Tables(spark, root).evm_logs.where(req.predicate()).select(LOG_COLUMNS)


def default_requests(spark: SparkSession, root: str) -> list[LogRequest]:
    return [
        LogRequest((ERC20_TRANSFER.topic0, ERC20_APPROVAL.topic0)),
        LogRequest((V3_SWAP.topic0, ERC20_TRANSFER.topic0)),
    ]


def union_log_filters(spark: SparkSession, root: str, requests: list[LogRequest] | None = None) -> DataFrame:
    """Logs matching any request, each input row once: one scan with the OR of the predicates."""
    requests = requests if requests is not None else default_requests(spark, root)
    pred = reduce(lambda a, b: a | b, [r.predicate() for r in requests])
    cols = [c for c in LOG_COLUMNS if c != "transaction_hash"]
    return Tables(spark, root).evm_logs.where(pred).select(cols)


def tx_hashes_per_block(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered block version, the transaction hash of each distinct log in log order.

    One aggregation per delivery: a set of (log_index, hash) pairs drops exact
    replays, and sorting it gives log order.  A group is one block's logs.
    """
    g = Tables(spark, root).evm_logs.groupBy("stream_id", "seq", "block_number", "block_hash").agg(
        F.array_sort(F.collect_set(F.struct("log_index", "transaction_hash"))).alias("_l")
    )
    return g.select(
        "stream_id", "seq", "block_number", "block_hash",
        F.transform("_l", lambda s: s["transaction_hash"]).alias("tx_hashes"),
        F.size("_l").alias("n_logs"),
    )


CANONICAL_COLUMNS = [
    "block_number", "block_hash", "block_time", "transaction_hash", "transaction_index", "log_index",
    "address", "topic0", "topics", "data", "seq",
]

# EVM logs carry at most four topics: those are tested by position (no lambda,
# so ingest stays in generated code); longer arrays fall back to ``forall``.
_HEX = "'^0x[0-9a-fA-F]*$'"
_TOPICS_HEX_SQL = (
    "CASE WHEN size(topics) <= 4 THEN "
    + " AND ".join(f"(size(topics) < {i} OR coalesce(try_element_at(topics, {i}) rlike {_HEX}, false))" for i in range(1, 5))
    + f" ELSE coalesce(forall(topics, t -> t rlike {_HEX}), false) END"
)

QUARANTINE_REASON_SQL = (
    "CASE WHEN size(topics) = 0 THEN 'no_topics' "
    f"WHEN NOT ({_TOPICS_HEX_SQL}) THEN 'topic_not_hex' "
    "WHEN NOT coalesce(data rlike '^0x[0-9a-fA-F]*$', false) THEN 'data_not_hex' END"
)


def canonical_log_outputs(logs: DataFrame, rollbacks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(canonical logs with ``block_bucket``, quarantined rows with a reason)."""
    checked = logs.withColumn("reason", F.expr(QUARANTINE_REASON_SQL))
    quarantine = checked.where(F.col("reason").isNotNull())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    good = once_per_log(drop_void(good, rollbacks).drop("stream_id"))
    out = good.select(
        *[
            F.lower(c).alias(c) if c in ("address", "topic0", "data")
            else F.transform("topics", F.lower).alias("topics") if c == "topics"
            else F.col(c)
            for c in CANONICAL_COLUMNS
        ],
        "block_bucket",
    )
    return out, quarantine


def write_canonical_logs(canonical: DataFrame, path: str) -> None:
    """Write the canonical table partitioned by ``block_bucket``, sorted by position in files.

    A range shuffle on the chain position gives tasks of even size (a busy
    bucket is split over several tasks and files) and each task's rows span
    few buckets, so files stay few and ordered.
    """
    (
        canonical.repartitionByRange("block_number", "log_index")
        .sortWithinPartitions("block_number", "log_index")
        .write.mode("overwrite")
        .partitionBy("block_bucket")
        .parquet(path)
    )


def canonical_logs(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Validate, drop void deliveries and replays, lower-case, and write the canonical log table.

    The table is written (partitioned by ``block_bucket``) and read back, so
    later jobs start from the written table rather than from this lineage.
    """
    t = Tables(spark, root)
    out, quarantine = canonical_log_outputs(t.evm_logs, t.rollbacks)
    path = out_path or fresh_dir(spark, "canonical_logs")
    write_canonical_logs(out, path)
    quarantine.write.mode("overwrite").parquet(path + "_quarantine")
    return spark.read.parquet(path).select(*CANONICAL_COLUMNS)


def finalized_heads(head_reports: DataFrame) -> DataFrame:
    """Per stream, the highest non-null finalized number ever reported."""
    return head_reports.where(F.col("finalized_number").isNotNull()).groupBy("stream_id").agg(
        F.max("finalized_number").alias("finalized")
    )


EXTRACT_COLUMNS = ["block_number", "block_hash", "transaction_index", "log_index", "address", "topics", "data"]


def finalized_blocks(t: Tables, request: LogRequest) -> DataFrame:
    """The finalized block versions in the request's range, those without logs included."""
    heads = F.broadcast(finalized_heads(t.head_reports))  # one row per stream
    blocks = t.block_headers.where(scan.in_range("block_number", request.from_block, request.to_block))
    blocks = drop_void(blocks.join(heads, "stream_id").where(F.col("block_number") <= F.col("finalized")), t.rollbacks)
    return blocks.select("block_number", "block_hash").distinct()


class RawExtract:
    """Stored logs of one filter, with the blocks that they cover, also those without a match.

    Each filter has its own folder below ``table``, named by a digest of its topics and addresses.  A run writes its logs and then its
    blocks under the run's number; the logs of a run that stopped before its blocks were written are never read.
    """

    def __init__(self, spark: SparkSession, table: str, request: LogRequest):
        wanted = [sorted(x.lower() for x in xs) if xs is not None else None for xs in (request.topic0s, request.addresses)]
        self.spark, self.request = spark, request
        self.folder = f"{table}/filter-{hashlib.sha256(json.dumps(wanted).encode()).hexdigest()[:16]}"
        self.covered = read_table_or_empty(spark, f"{self.folder}/blocks", "block_number bigint, block_hash string")

    def _stored(self) -> DataFrame:
        schema = _extract_schema().add("batch_id", "long")
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/logs")
        except AnalysisException as e:  # no run has found a log
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        """The stored logs in the request's range."""
        finished = F.broadcast(self.covered.select("batch_id").distinct())  # one row per run
        stored = self._stored().join(finished, "batch_id", "left_semi")
        return stored.where(scan.in_range("block_number", self.request.from_block, self.request.to_block)).select(EXTRACT_COLUMNS)

    def top_up(self, t: Tables) -> tuple[int, int]:
        """Add the logs of finalized blocks not covered yet; returns the numbers of blocks read and rows added."""
        runs = self.covered.select("batch_id").union(self._stored().select("batch_id"))
        run = (runs.agg(F.max("batch_id")).first()[0] or 0) + 1
        place = ["block_number", "block_hash"]
        lacking = finalized_blocks(t, self.request).join(self.covered, place, "left_anti").persist()
        blocks, low, high = lacking.agg(F.count("*"), F.min("block_number"), F.max("block_number")).first()
        if not blocks:
            return 0, 0
        logs = t.evm_logs.where(self.request.predicate() & scan.log_range(low, high)).join(lacking, place, "left_semi")
        rows = once_per_log(drop_void(logs, t.rollbacks).select("stream_id", "seq", *EXTRACT_COLUMNS)).select(EXTRACT_COLUMNS).persist()
        added = rows.count()  # before the blocks are written, which changes what is lacking
        write_batch(rows, f"{self.folder}/logs", run)
        write_batch(lacking, f"{self.folder}/blocks", run)
        rows.unpersist()
        lacking.unpersist()
        self.spark.catalog.refreshByPath(self.folder)  # frames that a caller has cached see the new run
        return blocks, added


def incremental_extract_into(spark: SparkSession, root: str, table: str, request: LogRequest) -> DataFrame:
    """Top up the stored logs of the request's filter below ``table`` with the blocks they lack; the logs in its range."""
    RawExtract(spark, table, request).top_up(Tables(spark, root))
    return RawExtract(spark, table, request).rows()


def _extract_schema():
    from pyspark.sql import types as T

    src = {f.name: f for f in SCHEMAS["evm_logs"].fields}
    return T.StructType([src[c] for c in EXTRACT_COLUMNS])


def incremental_extract(
    spark: SparkSession, root: str, request: LogRequest | None = None, table: str | None = None
) -> DataFrame:
    """Raw table of finalized logs for a filter (default: ERC-20 transfers), topped up per run."""
    request = request or LogRequest((ERC20_TRANSFER.topic0,))
    return incremental_extract_into(spark, root, table or fresh_dir(spark, "raw_extract"), request)


def extract_top_up(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """What four runs over the same store read: half the range, all of it twice, and then another topic."""
    t = Tables(spark, root)
    low, high = t.block_headers.agg(F.min("block_number"), F.max("block_number")).first()
    table = table or fresh_dir(spark, "raw_extract")
    runs = [] if low is None else [(ERC20_TRANSFER, (low + high) // 2), (ERC20_TRANSFER, high), (ERC20_TRANSFER, high), (V3_SWAP, high)]
    report = [(n, *RawExtract(spark, table, LogRequest((event.topic0,), None, low, end)).top_up(t)) for n, (event, end) in enumerate(runs, 1)]
    return spark.createDataFrame(report, "run int, blocks_read bigint, rows_added bigint")


def chain_ordered_rows(spark: SparkSession, root: str, n: int = 100, out_path: str | None = None) -> DataFrame:
    """Write all canonical transfers in chain order; return the first ``n`` with their rank.

    Range partitioning on the position keeps the written files globally
    ordered; the preview is a top-n (no full sort is collected).
    """
    t = Tables(spark, root)
    tr = canonical_transfers(t.evm_logs, t.rollbacks).select(*TRANSFER_COLUMNS)
    pos = ["block_number", "transaction_index", "log_index"]
    path = out_path or fresh_dir(spark, "ordered_transfers")
    tr.repartitionByRange(*pos).sortWithinPartitions(*pos).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    top = stored.orderBy(*pos).limit(n)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*pos)).cast("int").alias("rank"),
        *pos, "token_address", "from_address", "to_address", "amount",
    )


def export_transfer_rows(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Newline-delimited JSON of canonical transfers: epoch seconds and amounts as text."""
    t = Tables(spark, root)
    tr = canonical_transfers(t.evm_logs, t.rollbacks)
    rows = tr.select(
        F.col("block_number").alias("block"), "log_index",
        F.unix_seconds("block_time").alias("timestamp"),
        F.col("token_address").alias("token"), F.col("from_address").alias("from"),
        F.col("to_address").alias("to"), F.col("amount").alias("value"),
    )
    path = out_path or fresh_dir(spark, "transfers_json")
    rows.write.mode("overwrite").json(path)
    schema = "block bigint, log_index int, timestamp bigint, token string, `from` string, `to` string, value string"
    return spark.read.schema(schema).json(path)


# Reference SQL (DuckDB) over the same tables, stating each rule independently.
LOG_COLUMNS_SQL = (
    "stream_id, seq, block_number, block_hash, transaction_hash, transaction_index, log_index, "
    "address, topic0, topics, data"
)

SCAN_EVM_LOGS_SQL = "SELECT * FROM evm_logs WHERE block_number >= 0"

RESUME_FROM_CURSOR_SQL = (
    "SELECT stream_id, seq, block_number, block_hash, transaction_index, log_index, address, topics, data "
    "FROM evm_logs WHERE block_number >= 0"
)

SELECT_FIELDS_SQL = "SELECT block_number, block_hash, log_index, address, topics, data FROM evm_logs"

FILTER_LOGS_SQL = f"""
SELECT {LOG_COLUMNS_SQL} FROM evm_logs
WHERE lower(topic0) IN ('{ERC20_TRANSFER.topic0}')
"""

UNION_LOG_FILTERS_SQL = f"""
SELECT stream_id, seq, block_number, block_hash, transaction_index, log_index, address, topic0, topics, data
FROM evm_logs
WHERE lower(topic0) IN ('{ERC20_TRANSFER.topic0}', '{ERC20_APPROVAL.topic0}')
   OR lower(topic0) IN ('{V3_SWAP.topic0}', '{ERC20_TRANSFER.topic0}')
"""

TX_HASHES_PER_BLOCK_SQL = """
WITH d AS (SELECT DISTINCT stream_id, seq, block_number, block_hash, log_index, transaction_hash FROM evm_logs)
SELECT stream_id, seq, block_number, block_hash,
       list(transaction_hash ORDER BY log_index) AS tx_hashes, CAST(count(*) AS INTEGER) AS n_logs
FROM d GROUP BY stream_id, seq, block_number, block_hash
"""
