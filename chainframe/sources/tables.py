"""Declared schemas of the landed chain tables, and a reader that applies them.

Schemas are fixed and declared, never inferred from data: a reader that
inferred types would silently change column types when a file happens to hold
only nulls or only small numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()

# Landed log tables carry block_bucket = block_number div BUCKET_BLOCKS and
# may be partitioned by it.
BUCKET_BLOCKS = 10_000


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "evm_logs": _schema(
        ("stream_id", S), ("seq", L), ("block_number", L), ("block_hash", S), ("block_time", TS),
        ("transaction_hash", S), ("transaction_index", I), ("log_index", I), ("address", S),
        ("topic0", S), ("topics", T.ArrayType(S)), ("data", S), ("block_bucket", L),
    ),
    "block_headers": _schema(
        ("stream_id", S), ("seq", L), ("block_number", L), ("block_hash", S), ("parent_hash", S),
    ),
    "head_reports": _schema(("stream_id", S), ("seq", L), ("finalized_number", L), ("finalized_hash", S)),
    "rollbacks": _schema(("stream_id", S), ("seq", L), ("safe_block", L)),
    "forks": _schema(("fork_id", L), ("stream_id", S), ("seq", L)),
    "consensus_samples": _schema(("fork_id", L), ("block_number", L), ("block_hash", S)),
    "evm_calls": _schema(
        ("block_number", L), ("transaction_index", I), ("address", S), ("input", S), ("output", S),
    ),
    "sol_instructions": _schema(
        ("slot", L), ("transaction_index", I), ("instruction_index", I), ("program_id", S),
        ("accounts", T.ArrayType(S)), ("data", S),
    ),
    "pool_instructions": _schema(
        ("slot", L), ("transaction_index", I), ("instruction_index", I), ("program_id", S),
        ("accounts", T.ArrayType(S)), ("data", S),
    ),
    "sol_events": _schema(
        ("slot", L), ("transaction_index", I), ("log_index", I), ("program_id", S), ("msg", S),
    ),
    "sol_accounts": _schema(("slot", L), ("account", S), ("kind", S), ("data", S)),
    "feed_arrivals": _schema(("chain", S), ("block_number", L), ("block_time", TS), ("received_at", TS)),
    "rpc_arrivals": _schema(("chain", S), ("block_number", L), ("url", S), ("received_at", TS)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
