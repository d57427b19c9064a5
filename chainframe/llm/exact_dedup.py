"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Texts are compared without white space.  A group begins as all texts of one length; each round reads
the next stretch of bytes and splits every group by it.  Texts alone in their group leave at once,
and the others once their bytes are used up, so only copies are read to the end.  Groups are counted
with partial sums and joined back, so a group of any size is never gathered in one task.  A bitmap of
fixed size says which texts may have a group; the others stay where they are and are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.llm.common import texts, written

#: Bytes that the first round compares; each later one compares WIDER times as many.
FIRST, WIDER = 64, 32
#: Bits that say which groups exist.
MARKS = 1 << 24
SPACE = " \t\n\x0b\f\r"


def _in_some_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` without most of those whose (part, digit) isn't among ``groups``; none that is gets lost.

    The groups' hashes set bits of a map with MARKS bits, sent to all tasks as at most MARKS / 64 numbers.
    """
    mark = f"pmod(xxhash64(part, digit), {MARKS})"
    marks = groups.groupBy(F.expr(f"{mark} div 64").alias("_at")).agg(F.expr(f"bit_or(shiftleft(1L, cast({mark} % 64 as int)))").alias("_marks"))
    near = rows.join(F.broadcast(marks), F.expr(f"{mark} div 64") == F.col("_at"))
    return near.where(F.expr(f"getbit(_marks, cast({mark} % 64 as int)) = 1")).select(rows.columns)


def _split(rows: DataFrame, at: int, width: int) -> DataFrame:
    """Members of groups that still have two or more rows after splitting by ``width`` bytes."""
    rows = rows.withColumn("digit", F.expr(f"substring(bytes, {at + 1}, {width})"))
    groups = rows.groupBy("part", "digit").agg(F.min("row").alias("next"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that the join deals out rows anew and a large group can go to several tasks.
    groups = written(groups, "radix-counts")
    return _in_some_group(rows, groups).join(groups.hint("merge"), ["part", "digit"]).select("row", "bytes", F.col("next").alias("part"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document with its group of equal texts and whether it stays.

    Texts are equal when identical without ASCII white space; null counts as empty, and all empty
    texts are equal.  Of a group, the row with the most characters in its original text stays, then
    the smallest ``doc_id``; of rows that agree in both, any one.  Returns ``doc_id``, ``normal``
    (SHA-256 of the compared text, for reports only), ``keep_id``, ``group_size``, ``kept``.
    """
    bare = F.translate("text", SPACE, "")
    rows = written(
        texts(docs).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.char_length("text").alias("n_chars"), bare.cast("binary").alias("bytes")
        ).withColumn("normal", F.sha2("bytes", 256)),
        "normal-texts",
    )
    still, at, width, ended = rows.select("row", "bytes", F.octet_length("bytes").cast("long").alias("part")), 0, FIRST, []
    while True:
        still = written(_split(still, at, width).withColumn("ended", F.octet_length("bytes") <= at + width), "radix-groups")
        at, width = at + width, width * WIDER
        ended.append(still.where("ended").select("row", "part"))
        still = still.where("not ended").drop("ended")
        if still.isEmpty():
            break
    members = reduce(DataFrame.union, ended).join(rows.select("row", "doc_id", "n_chars"), "row")
    best = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best")
    groups = members.groupBy("part").agg(best, F.count("*").alias("group_size"))
    copies = members.select("row", "part").join(written(groups, "copy-groups"), "part").select("row", "best", "group_size")
    return rows.select("row", "doc_id", "normal").join(copies, "row", "left").select(
        "doc_id", "normal",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
