"""Exact median of an integer column without gathering its values in one place.

Spark's exact ``percentile`` keeps every distinct value of its group in one
buffer, which for a global median means one task holds them all.  Here the
rank is located in two small steps: counts per value range (at most about a
thousand ranges reach the driver), then counts per value inside the one
range that holds the rank.  Both steps are ordinary distributed aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000


def _value_at_rank(df: DataFrame, col: str, rank: int, lo: int, width: int) -> int:
    """The ``rank``-th smallest (0-based) value of an integer column."""
    per_range = (
        df.groupBy(F.expr(f"({col} - {lo}) div {width}").alias("r")).count().orderBy("r").collect()
    )
    seen = 0
    for row in per_range:
        if rank < seen + row["count"]:
            inside = (
                df.where(F.expr(f"({col} - {lo}) div {width}") == row["r"])
                .groupBy(col).count().orderBy(col).collect()
            )
            for v in inside:
                if rank < seen + v["count"]:
                    return v[col]
                seen += v["count"]
        seen += row["count"]
    raise ValueError("rank beyond the row count")


def median_value(df: DataFrame, col: str) -> int | None:
    """Exact median of an integer column, as ``percentile(col, 0.5)`` rounded down.

    With an even row count the two middle values are averaged and the result
    is rounded down; null values are ignored; an empty column gives None.
    """
    vals = df.select(F.col(col)).where(F.col(col).isNotNull())
    n, lo, hi = vals.agg(F.count(F.lit(1)), F.min(col), F.max(col)).first()
    if not n:
        return None
    width = max(1, (hi - lo) // RANGES + 1)
    low_rank, high_rank = (n - 1) // 2, n // 2
    a = _value_at_rank(vals, col, low_rank, lo, width)
    b = a if high_rank == low_rank else _value_at_rank(vals, col, high_rank, lo, width)
    return (a + b) // 2


def group_quantiles(df: DataFrame, keys: list[str], col: str, shares: dict[str, int], width: int = 1000) -> DataFrame:
    """Per group and each name in ``shares``: the smallest value that so many percent of the group's values don't exceed.

    Values are counted first by range and then within the range that holds the rank, so neither a group's rows nor all its
    different values meet in one task.  Nulls don't count.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col(col) / width))
    by_range = Window.partitionBy(*keys).orderBy("_range")
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"))
    ranges = ranges.withColumn("_upto", F.sum("_in").over(by_range)).withColumn("_all", F.sum("_in").over(Window.partitionBy(*keys)))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), F.ceil(F.col("_all") * share / 100).alias("_rank")) for name, share in shares.items()]))
    spots = ranges.select(*keys, "_range", (F.col("_upto") - F.col("_in")).alias("_before"), "_upto", wanted.alias("_w"))
    spots = spots.where("_w._rank > _before and _w._rank <= _upto").select(*keys, "_range", "_before", "_w.*")
    inside = counts.withColumn("_sum", F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(col)))
    hits = inside.join(spots, [*keys, "_range"]).where("_before + _sum >= _rank")
    return hits.groupBy(*keys).agg(*[F.min(F.when(F.col("_name") == name, F.col(col))).alias(name) for name in shares])
