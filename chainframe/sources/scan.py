"""Range scans over landed tables, cursors, and the incremental raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BUCKET_BLOCKS, read_table


def resolve_range(from_block: int, to_block: int | str | None) -> tuple[int, int | None]:
    """Inclusive ``[from, to]``; ``to`` may be absent (open-ended) or ``'+n'`` (``from + n``)."""
    if isinstance(to_block, str):
        t = to_block.replace(",", "").strip()
        to_block = from_block + int(t[1:]) if t.startswith("+") else int(t)
    return from_block, to_block


def in_range(col: str, lo: int | None, hi: int | None) -> F.Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return cond


def log_range(lo: int | None, hi: int | None) -> F.Column:
    """Inclusive block range of a log table, also stated on ``block_bucket``.

    The bucket image lets a bucket-partitioned table skip whole folders; on a
    plain file it is one more statistics filter.
    """
    return in_range("block_number", lo, hi) & in_range(
        "block_bucket", None if lo is None else lo // BUCKET_BLOCKS, None if hi is None else hi // BUCKET_BLOCKS
    )


def scan_evm_logs(
    spark: SparkSession, root: str, from_block: int = 0, to_block: int | str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Logs of an inclusive block range and, as a side output, the block headers.

    Headers live in their own table, so blocks without logs survive a scan.
    The range predicate is on a plain column and reaches the Parquet reader;
    its image on ``block_bucket`` prunes partitions of a bucketed layout.
    """
    lo, hi = resolve_range(from_block, to_block)
    logs = read_table(spark, root, "evm_logs").where(log_range(lo, hi))
    headers = read_table(spark, root, "block_headers").where(in_range("block_number", lo, hi))
    return logs, headers


def scan_solana_instructions(
    spark: SparkSession, root: str, from_slot: int = 0, to_slot: int | None = None
) -> DataFrame:
    """Instructions of an inclusive slot range with ``data`` as ``0x`` lower-case hex."""
    df = read_table(spark, root, "sol_instructions").where(in_range("slot", from_slot, to_slot))
    return df.withColumn("data", F.concat(F.lit("0x"), F.regexp_replace(F.lower("data"), "^0x", "")))


def resume_from_cursor(
    spark: SparkSession, root: str, from_block: int = 0, to_block: int | None = None, cursor: int | None = None
) -> DataFrame:
    """Logs of ``[from, to]`` strictly after ``cursor`` (the whole range without one)."""
    lo = from_block if cursor is None else max(from_block, cursor + 1)
    return read_table(spark, root, "evm_logs").where(log_range(lo, to_block))
