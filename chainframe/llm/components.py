"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.llm.common import written


def _star(links: DataFrame, both: bool) -> DataFrame:
    """Links each neighbour of a node to the smallest one: of larger neighbours (``both``), or smaller."""
    around = links.union(links.select("b", "a")) if both else links
    # Written first, so that the join can split a node with many links among tasks.
    least = written(around.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    if both:  # a's larger neighbours move to the smallest node around a
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:  # a and its smaller neighbours move there
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, of every node in ``links`` (a, b).

    Links count in both directions; repeated ones and links of a node with itself change nothing.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        n = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if n == seen or not n[0]:
            break
        seen, links = n, written(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
