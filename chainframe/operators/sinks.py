"""Read semantics of append-only sink tables.

Sink tables are never updated in place: rows are appended per batch, and
readers apply the table's rule.  A signed-row table cancels ``+1`` rows with
equal ``-1`` rows; a last-write-wins table keeps the newest row per key; an
upsert table is rewritten for the keys a batch touched only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_signed_rows(signed: DataFrame, sign_col: str = "sign") -> DataFrame:
    """Live rows of a signed-row log: each payload repeated by its positive sign sum.

    Partial aggregation sums signs map-side, so a payload's copies never meet
    in one task; only payloads with a positive sum are expanded again.
    """
    payload = [c for c in signed.columns if c != sign_col]
    sums = signed.groupBy(*payload).agg(F.sum(sign_col).alias("_n")).where(F.col("_n") > 0)
    return sums.select(*payload, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_r")).drop("_r")


def latest_by_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row written per key, by the ``order`` columns (for example batch, then delivery)."""
    payload = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_l")).select(
        *keys, *[F.col(f"_l.{c}").alias(c) for c in payload]
    )


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or replace rows by key: untouched old rows plus every new row."""
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new)


def read_committed(table: DataFrame, progress: DataFrame) -> DataFrame:
    """Rows of batches that have a progress row.

    A batch whose data was written but whose progress was not yet is
    invisible, so readers see every table at the same recorded batch.  Only
    the last recorded batch id (one value) reaches the driver.
    """
    last = progress.agg(F.max("batch_id")).first()[0]
    if last is None:
        return table.limit(0)
    return table.where(F.col("batch_id") <= last)
