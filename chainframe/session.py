"""Session settings and helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows below which a derived lookup table is broadcast; above it, jobs fall
# back to a shuffle join.  Lookup tables here are built from rollbacks, forks
# or registries, which grow far slower than the log tables they filter.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume (UTC, ANSI, AQE)."""
    b = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write only below this folder, which a
    cluster names so that every executor reaches it.  A local session without
    the setting gets a new temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local["):
        d = tempfile.mkdtemp(prefix="chainframe-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder, for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven below ``max_rows``.

    Counting runs the (small, derived) plan once; larger inputs are left to a
    shuffle join, which adaptive execution may still turn into a broadcast.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def fixed_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add columns through a one-row ``inline`` so that each is computed once per row.

    Filters on later columns (such as a reject reason) are pushed down through
    projections by substituting the projected expressions; a generator is not
    rewritten that way, so a body or name referenced many times is not
    re-evaluated at every reference.
    """
    from pyspark.sql import functions as F

    return df.select("*", F.inline(F.array(F.struct(*[F.expr(e).alias(n) for n, e in exprs.items()]))))
