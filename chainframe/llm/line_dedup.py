"""Repeated passages removed from documents by joining windows of line hashes.

A window holds consecutive lines up to a number of words, and every line starts one.  All windows are
kept.  Each is looked up by the hash of all its lines, together with the smallest line hash, and meets
only the first place that has both, never all its copies.  From there the match is extended line by
line both ways, and the later copy of each run is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainframe.llm.common import WORD, texts, written

KEY = ["doc_id", "version"]


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with words: key, place in the text, number, hash and number of words."""
    # The version tells apart rows that share an id; rows equal in both are one document here.
    rows = texts(docs).select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    words = F.size(F.regexp_extract_all("line", F.lit(WORD), F.lit(0)))
    rows = rows.select(*KEY, "place", F.xxhash64(F.btrim("line")).alias("hash"), words.alias("words")).where("words > 0")
    rows = rows.repartition(*KEY).dropDuplicates([*KEY, "place"])
    in_text = Window.partitionBy(*KEY).orderBy("place")
    return rows.select("*", F.row_number().over(in_text).alias("line"), F.sum("words").over(in_text).alias("until"))


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id``, ``version`` and ``place`` of lines in later copies of runs of ``min_words`` or more.

    A run is a sequence of equal lines, blank ones aside.  Its first copy by ``doc_id``, then place, stays.
    """
    lines = written(_lines(docs), "lines")
    ahead = Window.partitionBy(*KEY).orderBy(F.col("until") - F.col("words")).rangeBetween(0, min_words - 1)
    before = Window.partitionBy(*KEY).orderBy(F.col("until") - F.col("words")).rangeBetween(1 - min_words, -1)
    here = F.struct(*KEY, "line")
    # Lines beside a window that a match may still cover: with min_words or more they'd be a window of their own.
    after = Window.partitionBy(*KEY).orderBy("until").rangeBetween(1, min_words - 1)
    lines = lines.withColumn("after", F.count("*").over(after))
    windows = lines.select(
        *KEY, "line", F.min("hash").over(ahead).alias("fingerprint"), F.xxhash64(F.collect_list("hash").over(ahead)).alias("around"),
        F.count("*").over(ahead).alias("n"), F.sum("words").over(ahead).alias("size"),
        F.count("*").over(before).alias("before"), F.last("after").over(ahead).alias("after"),
    ).where(F.col("size") >= min_words)
    firsts = windows.groupBy("fingerprint", "around").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first <> last").drop("last")
    firsts = written(firsts, "first-windows")  # the join can then split a common passage among tasks
    seeds = windows.join(firsts, ["fingerprint", "around"]).where(F.col("first") < here)
    # Documents are joined as structs, which are equal also where both ids are null.
    # A match is a document, an earlier place and the distance of their line numbers.
    pair = [*KEY, "source", "apart"]
    last = F.col("line") + F.col("n") - 1
    reach = seeds.select(
        *KEY, F.struct("first.doc_id", "first.version").alias("source"), (F.col("line") - F.col("first.line")).alias("apart"), "line", last.alias("last"),
        F.explode(F.sequence(F.col("line") - F.col("before"), last + F.col("after"))).alias("at"),
    )
    reach = reach.groupBy(*pair, F.col("at").alias("line")).agg(F.max(F.col("at").between(F.col("line"), F.col("last"))).alias("seed"))
    own = lines.select(F.struct(*KEY).alias("document"), "line", "hash", "place")
    earlier = lines.select(F.struct(*KEY).alias("source"), F.col("line").alias("source_line"), F.col("hash"))
    equal = reach.withColumn("document", F.struct(*KEY)).join(own, ["document", "line"]).withColumn("source_line", F.col("line") - F.col("apart")).join(earlier, ["source", "source_line", "hash"])
    run = F.col("line") - F.row_number().over(Window.partitionBy(*pair).orderBy("line"))
    equal = equal.withColumn("run", run).withColumn("whole", F.max("seed").over(Window.partitionBy(*pair, "run")))
    return equal.where("whole").select(*KEY, "place").distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of repeated runs of lines, and ``dropped_lines``, their places.

    Every row stays: a text that is all copies becomes empty, and texts without copies don't change.
    Rows that share id and text are treated alike, as one document.  Null texts stay null.
    """
    dropped = repeated_lines(docs, min_words).groupBy(*KEY).agg(F.array_sort(F.collect_list("place")).alias("dropped_lines"))
    dropped = written(dropped, "repeated-lines").select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "dropped_lines")
    dropped = dropped.hint("merge")  # it grows with the documents
    rows = docs.drop("dropped_lines").withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_version")), "left")
    left = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("dropped_lines", at))
    text = F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return rows.withColumn("text", text).drop("_text", "_doc", "_version")
