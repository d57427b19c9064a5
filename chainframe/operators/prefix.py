"""Ordered scans (running maximum, running sum, previous row) that stay parallel on hot keys.

A window partitioned only by a stream or an address sends a whole key to one
task; one stream may hold a third of all rows.  These scans split the order
axis into buckets: each bucket is scanned on its own, then combined with a
small per-bucket summary scanned per key (one row per key and bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame, keys: list[str], order: list[str], value: str, out: str, bucket_col: str, width: int
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the key up to and including this one.

    ``bucket_col`` (an integer order column) is cut into buckets of ``width``;
    nulls are ignored, as by ``max``.
    """
    b = df.withColumn("_pb", F.expr(f"{bucket_col} div {width}"))
    local_w = Window.partitionBy(*keys, "_pb").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.max(value).over(local_w))
    summary = b.groupBy(*keys, "_pb").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*keys, "_pb", F.max("_bmax").over(before).alias("_prior"))
    return (
        local.join(prefix, keys + ["_pb"], "left")
        .withColumn(out, F.greatest("_local", "_prior"))
        .drop("_pb", "_local", "_prior")
    )


def running_sum(df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket_col: str, width: int) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum over rows of the key up to and including this one."""
    b = df.withColumn("_pb", F.expr(f"{bucket_col} div {width}"))
    local_w = Window.partitionBy(*keys, "_pb").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumns({v: F.sum(v).over(local_w) for v in values})
    before = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    summary = b.groupBy(*keys, "_pb").agg(*[F.sum(v).alias(v) for v in values])
    prefix = summary.select(*keys, "_pb", *[F.sum(v).over(before).alias(f"_prior_{v}") for v in values])
    joined = local.join(prefix, keys + ["_pb"])
    return joined.withColumns({v: F.col(v) + F.coalesce(f"_prior_{v}", F.lit(0)) for v in values}).select(df.columns)


def previous_row(
    df: DataFrame, keys: list[str], order_col: str, cols: list[str], prefix: str, width: int
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the values of the key's previous row by ``order_col``.

    ``order_col`` must be an integer column unique per key.  Within a bucket
    ``lag`` gives the previous row; the first row of a bucket takes the last
    row of the nearest earlier non-empty bucket, found from the per-bucket
    maxima.
    """
    b = df.withColumn("_pb", F.expr(f"{order_col} div {width}"))
    w = Window.partitionBy(*keys, "_pb").orderBy(order_col)
    local = b.select(
        "*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols], F.lag(order_col).over(w).alias("_lag_o")
    )
    last = b.groupBy(*keys, "_pb").agg(F.max_by(F.struct(*cols), order_col).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_pb")
    carry = last.select(*keys, "_pb", F.lag("_last").over(before).alias("_carry"))
    j = local.join(carry, keys + ["_pb"], "left")
    return j.select(
        *df.columns,
        *[
            F.when(F.col("_lag_o").isNotNull(), F.col(f"_lag_{c}")).otherwise(F.col(f"_carry.{c}")).alias(prefix + c)
            for c in cols
        ],
    )
