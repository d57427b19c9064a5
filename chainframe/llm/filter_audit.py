"""What each document filter removes, alone and after others, in every order of applying them.

Whether a document fails a filter doesn't depend on the filters before it.  So documents are counted
once by the set of filters they fail, and each order is worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainframe.llm.common import written
from chainframe.llm.text_counts import with_counts

#: When a document fails a filter, by the counts of its text.  COPY fails texts that an earlier document has.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
}
COPY = "E"
_BITS = {name: 1 << i for i, name in enumerate([*FILTERS, COPY])}


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Numbers of documents ``n`` by ``part`` (their source), ``fails`` (bits of the failed filters), ``good`` and ``toxic``.

    A null text counts as empty and a null source as the empty string.  A document is a copy if one with
    a smaller id has the same text; documents without an id are never copies and have none.  Rows that
    repeat an id count each.  Of several labels for one id, any 1 counts.
    """
    fails = " + ".join(f"if({rule}, {_BITS[name]}, 0)" for name, rule in FILTERS.items())
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    rows = with_counts(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), digest.alias("digest"), text.alias("text")))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.select("doc_id", "part", "digest", F.expr(fails).alias("fails")).join(marks, "doc_id", "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    kind = ["part", "fails", "good", "toxic"]
    by_id = written(rows.groupBy("digest", "doc_id", *kind).agg(F.count("*").alias("n")), "failed-filters")

    # All documents with an id count as copies at first; then the first of each text is put right.
    same_id = by_id.where("doc_id is not null").groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kind, "n")).alias("rows"))
    firsts = same_id.groupBy("digest").agg(F.min_by("rows", "doc_id").alias("rows")).select(F.inline("rows"))
    copied = (F.col("fails") + _BITS[COPY]).alias("fails")
    every = by_id.select("part", F.when(F.col("doc_id").isNull(), F.col("fails")).otherwise(copied).alias("fails"), "good", "toxic", "n")
    moved = firsts.select("part", F.inline(F.array(F.struct(copied, (-F.col("n")).alias("n")), F.struct("fails", "n"))), "good", "toxic")
    return every.unionByName(moved).groupBy(*kind).agg(F.sum("n").alias("n")).where("n > 0")


def orders() -> list[tuple[str, int, int, int]]:
    """Each order of the filters and step in it, with the step's filter and those before it, as bits."""
    return [
        ("".join(order), step + 1, _BITS[name], sum(_BITS[x] for x in order[:step]))
        for order in permutations(_BITS) for step, name in enumerate(order)
    ]


def audit(counts: DataFrame) -> DataFrame:
    """One row per part, order of filters and step, from the ``failures``.

    ``kept`` after the step; ``removed`` by it; ``redundant``: failing its filter, but removed before;
    ``unique_fails``: failing no other filter; ``good_lost`` and ``toxic_lost``: labelled documents among the removed;
    ``shapley``: what the step's filter removes, summed over all orders.  Without documents there are no rows.
    """
    bits = F.array(*[F.lit(b) for b in _BITS.values()])
    pairs = counts.withColumn("bit", F.explode(bits)).withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(_BITS) - 1)))).where("before & bit = 0")

    def documents(condition: str) -> F.Column:
        return F.expr(f"sum(if({condition}, n, 0L))")

    removed = "fails & before = 0 and fails & bit <> 0"
    sums = pairs.groupBy("part", "bit", "before").agg(
        documents("fails & (before | bit) = 0").alias("kept"), documents(removed).alias("removed"),
        documents("fails & before <> 0 and fails & bit <> 0").alias("redundant"), documents("fails = bit").alias("unique_fails"),
        documents(f"{removed} and good").alias("good_lost"), documents(f"{removed} and toxic").alias("toxic_lost"),
    )
    steps = counts.sparkSession.createDataFrame(orders(), "filter_order string, step int, bit int, before int")
    every = sums.join(F.broadcast(steps), ["bit", "before"])
    return every.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
