"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Each source gets a target in words.  Whole passes over the source come first; what is left is a weighted
sample without replacement: a document's key is an exponential variable divided by its quality,
and the smallest keys are taken until their sizes reach the budget.  Keys fall into ranges whose
sizes are summed first, so only the range where a source's budget ends is sorted, and a source
of any size is never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainframe.llm.common import WORD, written

#: Ranges of keys in each source.
RANGES = 4096


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """The share of a text's characters that aren't symbols or digits, 0.05 at least; null counts as empty."""
    plain = F.char_length(F.translate(text, "#*$%&|<>{}[]=~^_\\/0123456789!", ""))
    return F.greatest(F.lit(0.05), F.coalesce(plain / F.greatest(F.char_length(text), F.lit(1)), F.lit(0.05)))


def sample_key(quality: Column, seed: int) -> Column:
    """The exponential key of a document, fixed by its id, text length and ``seed``."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), F.char_length("text")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(draw) / quality


def source_targets(sources: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """``target`` words of each row of ``sources`` (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``total`` times all words.
    None gets more than ``most`` times its own; the excess is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # a row for each source
    cap = F.col("source_size") * most
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1))
    rows = rows.withColumn("full_at", cap / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return rows.withColumn("target", F.least(cap, F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).select("source", "source_size", "target")


def plan_mix(sized: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """What each source gives: ``passes`` over all of it, then its documents with keys up to ``last_key``."""
    place = F.floor((1 - F.exp(-F.col("key"))) * RANGES).alias("range")
    ranges = written(sized.groupBy("source", place).agg(F.sum("size").alias("size")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = written(targets.withColumn("passes", passes.cast("long")).withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))), "mix-targets")
    so_far = Window.partitionBy("source").orderBy("range")
    ends = ranges.withColumn("until", F.sum("size").over(so_far)).alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    # The range in which the budget ends; a budget of nothing takes nothing.
    ends = ends.where("budget > 0 and until >= budget and until - size < budget").selectExpr("r.source", "range", "until - size as before", "budget")
    edge = sized.withColumn("range", place).alias("s").join(written(ends, "mix-ends").alias("e"), F.expr("s.source <=> e.source and s.range = e.range"))
    edge = edge.selectExpr("s.source", "key", "size", "before", "budget").withColumn("start", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    taken = F.max(F.when(F.col("start") + F.col("size") / 2 <= F.col("budget"), F.col("key")))
    edge = edge.groupBy("source").agg(taken.alias("last_key"), F.min("key").alias("first_key"))
    # Where nothing in that range fits, everything before it does.
    plan = targets.alias("t").join(edge.alias("e"), F.expr("t.source <=> e.source"), "left")
    return written(plan.selectExpr("t.source", "source_size", "target", "passes", "last_key", "first_key"), "mix-plan")


def _copies() -> Column:
    """How often a document is in the mix."""
    fits = F.coalesce(F.col("key") <= F.col("last_key"), F.col("key") < F.col("first_key"), F.lit(False))
    return F.col("passes") + fits.cast("long")


def mix_sizes(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    Null and empty texts have size 0; null is a source of its own.  Rows equal in id and length share their
    key, so they are taken or left together.  The same documents always give the same mix.
    """
    sized = written(docs.select("doc_id", "source", n_words().alias("size"), sample_key(text_quality(), seed).alias("key")), "sizes")
    plan = plan_mix(sized, weights, total, most)
    return sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("doc_id", "size", "source_size", "target", _copies().alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    key = sample_key(text_quality(), seed)
    sized = written(docs.select("source", n_words().alias("size"), key.alias("key")), "sizes")
    plan = plan_mix(sized, weights, total, most).select(F.col("source").alias("_source"), "passes", "last_key", "first_key")
    rows = docs.select(F.struct("*").alias("row"), "source", key.alias("key")).join(plan, F.expr("source <=> _source"))
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("row.*")
