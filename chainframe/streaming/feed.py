"""Following landed delivery files with Structured Streaming.

A feed folder holds ``logs/`` (files with the ``evm_logs`` schema) and, from
the first fork and the first finality report on, ``rollbacks/`` and ``heads/``
(files with the ``rollbacks`` and ``head_reports`` schemas), landed in delivery
order.  Logs are read as a file stream with a declared schema; rollbacks known
up to a batch are those landed with a delivery number at or below the batch's
highest one, which is the rollback stream read in seq order.

Sink tables are append-only and partitioned by ``batch_id``.  A batch
overwrites only its own partitions, so a replayed batch (after a failure
between the data write and the checkpoint commit) changes nothing, and a
``progress`` row written last makes the batch visible to readers.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.forks import stream_watermarks
from ..sources.tables import SCHEMAS


def logs_dir(feed: str) -> str:
    return os.path.join(feed, "logs")


def read_landed(spark: SparkSession, feed: str, folder: str, table: str) -> DataFrame:
    """All rows landed so far in one of the feed's folders, with the schema of ``table``; none before the folder exists."""
    try:
        return spark.read.schema(SCHEMAS[table]).parquet(os.path.join(feed, folder))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[table])


def _follow_folder(spark: SparkSession, feed: str, folder: str, table: str, max_files_per_trigger: int) -> DataFrame:
    """A folder's files as a stream.  While the folder is missing, a pattern stands for it and finds its files once it appears."""
    files = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger)
    try:
        return files.parquet(os.path.join(feed, folder))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return files.parquet(os.path.join(feed, f"{folder[:-1]}[{folder[-1]}]"))


def read_log_stream(spark: SparkSession, feed: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landed logs as a stream, oldest files first, with the declared schema."""
    return _follow_folder(spark, feed, "logs", "evm_logs", max_files_per_trigger)


def read_deliveries(spark: SparkSession, feed: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed logs and rollbacks as one stream; ``is_log`` tells them apart.

    A rollback is input like a log, so it starts a batch also when no log follows it.  A feed without a fork so far
    has no rollbacks folder.
    """
    rollbacks = _follow_folder(spark, feed, "rollbacks", "rollbacks", max_files_per_trigger)
    rollbacks = rollbacks.select("stream_id", "seq", "safe_block", F.lit(False).alias("is_log"))
    logs = read_log_stream(spark, feed, max_files_per_trigger).withColumn("is_log", F.lit(True))
    return logs.unionByName(rollbacks, allowMissingColumns=True)


def known_rollbacks(spark: SparkSession, feed: str) -> DataFrame:
    """All rollbacks landed so far; one voids only deliveries numbered below it, so it can be applied at any time."""
    return read_landed(spark, feed, "rollbacks", "rollbacks").dropDuplicates(["stream_id", "seq"])


def finalized_heads(spark: SparkSession, feed: str) -> DataFrame:
    """Per stream, the highest finalized block reported so far in ``heads/``; a stream without a report has no row."""
    return stream_watermarks(read_landed(spark, feed, "heads", "head_reports"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows into its own ``batch_id`` partition, replacing any earlier attempt.

    The partition's folder is the target, not the table's: Spark drops cached frames that read what a write
    names, and a batch holds frames that read the tables it adds to.
    """
    df.drop("batch_id").write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def write_and_read(df: DataFrame, path: str, batch_id: int = 0) -> DataFrame:
    """Write rows as ``write_batch`` does and return them as read from there: plans that use them no longer hold how they were made."""
    write_batch(df, path, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink table, or an empty frame of its schema before the first batch."""
    try:
        return spark.read.parquet(path)
    except Exception as e:  # the table does not exist before the first batch
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return spark.createDataFrame([], schema + ", batch_id bigint")


def run_to_end(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process(batch_df, batch_id)`` over everything landed, then stop.

    The checkpoint records which files each batch consumed, so a restarted
    job neither loses nor repeats a file.
    """
    q = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def max_seq_per_stream(df: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    m = df.groupBy("stream_id").agg(F.max("seq").alias("_max_seq"))
    if previous is not None:
        m = m.unionByName(previous).groupBy("stream_id").agg(F.max("_max_seq").alias("_max_seq"))
    return m
