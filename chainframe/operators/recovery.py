"""A stored ledger that a restart brings back to its saved cursor.

A ledger folder holds ``history`` (one row per leg), ``state`` (per key: the sum and number of its legs) and
``reached`` (the last block in both), written in this order.  Every step reads one folder and writes a new one, so an
interrupted step leaves its input as it was and can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wide
from . import ledger as L

_PARTS = [f"d{j}" for j in range(wide.N_LIMBS)]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}")


def _write(spark: SparkSession, folder: str, history: DataFrame, state: DataFrame, block: int | None) -> None:
    history.write.parquet(f"{folder}/history")
    state.write.parquet(f"{folder}/state")
    spark.createDataFrame([(block,)], "block bigint").write.parquet(f"{folder}/reached")


def _sums(history: DataFrame, sign: int = 1) -> DataFrame:
    return history.groupBy(*L.KEY).agg(*[(F.sum(d) * sign).alias(d) for d in _PARTS], (F.count("*") * sign).alias("legs"))


def reached(spark: SparkSession, folder: str) -> int | None:
    """The last block that the ledger holds."""
    return _read(spark, folder, "reached").first()["block"]


def advance(spark: SparkSession, folder: str | None, transfers: DataFrame, block: int, out: str) -> None:
    """Write to ``out`` the ledger in ``folder`` (None: an empty one) with the later transfers up to ``block``."""
    after = reached(spark, folder) if folder else None
    new = transfers.where(F.col("block_number") <= block)
    if after is not None:
        new = new.where(F.col("block_number") > after)
    history = L.legs(new).select(*L.KEY, *L.POSITION, "leg", *[F.col("delta_limbs")[j].alias(d) for j, d in enumerate(_PARTS)])
    if folder:
        history = _read(spark, folder, "history").unionByName(history)
    history.write.parquet(f"{out}/history")
    added = _sums(_read(spark, out, "history") if after is None else _read(spark, out, "history").where(F.col("block_number") > after))
    state = added if after is None else _merged(_read(spark, folder, "state").unionByName(added))
    state.write.parquet(f"{out}/state")
    spark.createDataFrame([(block,)], "block bigint").write.parquet(f"{out}/reached")


def _merged(states: DataFrame) -> DataFrame:
    return states.groupBy(*L.KEY).agg(*[F.sum(c).alias(c) for c in (*_PARTS, "legs")]).where("legs > 0")


def restart(spark: SparkSession, folder: str, cursor: int | None, out: str) -> tuple[str, DataFrame]:
    """The folder to go on from, with nothing past the saved ``cursor``, and the history rows that were purged.

    A ledger that stopped at the cursor is used as it is.  One that got further is written to ``out`` without the rows past the
    cursor (all of them, if no cursor was saved), and their sums are taken out of the state, so only those rows
    are added up again.  One that is behind its cursor has lost rows, which is an error.
    """
    at = reached(spark, folder)
    history = _read(spark, folder, "history")
    if at == cursor:
        return folder, history.limit(0)
    if at is None or (cursor is not None and at < cursor):
        raise RuntimeError(f"the ledger holds blocks up to {at}, but its cursor is {cursor}")
    late = F.lit(True) if cursor is None else F.col("block_number") > cursor
    state = _merged(_read(spark, folder, "state").unionByName(_sums(history.where(late), sign=-1)))
    _write(spark, out, history.where(~late), state, cursor)
    return out, history.where(late)


def balances(spark: SparkSession, folder: str, name: str = "balance") -> DataFrame:
    """Exact balance of each key of the stored ledger."""
    amount = F.expr(wide.limbs_to_decimal_sql("array(" + ", ".join(_PARTS) + ")"))
    return _read(spark, folder, "state").select(*L.KEY, amount.alias(name))
