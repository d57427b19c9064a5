"""Spelling variants: frequent words one edit apart, each led to its most frequent form.

Words are compared in sorted order.  A word's table of edits is kept by rows, one for each letter of the
other word; neighbours in the sorted list share their first letters and so their first rows.  Only three cells of a row
can hold one edit or less.  Where none does, all words with that beginning are skipped.

The list is dealt out in groups of words of like length.  A group too large for a task is split in two:
one edit leaves the first or the second half of a word as it is, so each pair meets again where that half agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.llm.common import written

#: Letters: A-Z, a-z and those of the Latin-1 block.
LETTER = "[A-Za-zÀ-ÿ]"
#: A group of more words is split.
MOST = 1000


def words(docs: DataFrame, least: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for each run of ``least`` letters or more in whole texts, A-Z in lower case; null texts have none."""
    found = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", lower)


def vocabulary(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Each ``word`` of enough letters that occurs often enough, and how often (``n``); nulls don't count."""
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def near_pairs(listed: list[str]) -> Iterator[tuple[int, int]]:
    """Places of the words of a sorted list that are exactly one inserted, deleted or replaced letter apart."""
    n = len(listed)
    shared = [0] * (n + 1)  # letters that a word shares with the one before it
    for i in range(1, n):
        a, b = listed[i - 1], listed[i]
        k, most = 0, min(len(a), len(b))
        while k < most and a[k] == b[k]:
            k += 1
        shared[i] = k
    shared[n] = -1
    after = [n] * (n + 1)  # the next word that shares fewer letters than this one does
    for i in range(n - 1, -1, -1):
        j = i + 1
        while shared[j] >= shared[i]:
            j = after[j]
        after[i] = j
    for i, word in enumerate(listed):
        size = len(word)
        padded = "\0" + word + "\0\0"
        # rows[k]: edits between the other word's first k letters and this word's first k-1, k and k+1.
        rows = [(1, 0, 1)] * (size + 1)
        j, depth = i + 1, shared[i + 1]
        while j < n:
            other = listed[j]
            del rows[depth + 1 :]
            before, at, over = rows[depth]
            for k in range(depth, len(other)):
                letter = other[k]
                first = min(before + (letter != padded[k]), at + 1)
                same = min(at + (letter != padded[k + 1]), over + 1, first + 1) if k < size else 2
                over = min(over + (letter != padded[k + 2]), same + 1) if k + 1 < size else 2
                before, at = first, same
                if before > 1 and at > 1 and over > 1:
                    depth = k + 1
                    break
                rows.append((before, at, over))
            else:
                if abs(size - len(other)) < 2 and rows[-1][size - len(other) + 1] == 1:
                    yield i, j
                depth = len(other) + 1  # go on with the next word, whatever it shares
            j += 1
            # Skip the words that begin like this one up to the letter that was one edit too many.
            while shared[j] >= depth:
                j = after[j]
            depth = shared[j]


def _pairs(rows: DataFrame) -> DataFrame:
    """Both directions of each pair within a group: ``word``, ``near`` and how often that occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for (size, _, _), group in groupby(listed, lambda row: row[:3]):
            group = list(group)
            if len(group) > 1:
                for i, j in near_pairs([row[3] for row in group]):
                    (_, _, _, _, a, n), (_, _, _, _, b, m) = group[i], group[j]
                    if min(len(a), len(b)) == size:  # two longer words meet in the group of their own size
                        out += (a, b, m), (b, a, n)
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "near", "near_n"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "near", "near_n"])

    keys = ["size", "head", "tail"]
    dealt = rows.select(*keys, "middle", "word", "n").repartition(*keys).sortWithinPartitions(*keys, "middle")
    return dealt.mapInArrow(run, "word string, near string, near_n long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, in both directions: ``word``, ``near``, ``near_n``."""
    # A group holds the words of one size and those one letter longer that agree in head and tail; the edit is in the middle.
    sizes = F.explode(F.array(F.char_length("word") - 1, F.char_length("word")))
    rows = vocabulary.select("word", "n", sizes.alias("size"), F.lit("").alias("head"), F.lit("").alias("tail"), F.col("word").alias("middle"))
    rows, found = written(rows, "words-by-size"), []
    while True:
        keys = ["size", "head", "tail"]
        left = F.col("size") - F.char_length("head") - F.char_length("tail")
        large = written(rows.groupBy(*keys).count().where((F.col("count") > MOST) & (left > 1)).select(*keys), "large-groups")
        found.append(written(_pairs(rows.join(large, keys, "left_anti")), "near-words"))
        if large.isEmpty():
            break
        half = F.expr("int((size - char_length(head) - char_length(tail)) / 2)")
        rest = F.expr("size - char_length(head) - char_length(tail)") - half
        split = rows.join(large, keys).withColumns({"half": half, "rest": rest, "long": F.char_length("middle")})
        halves = F.inline(F.array(
            F.struct(F.expr("concat(head, left(middle, half))").alias("head"), F.col("tail"), F.expr("substring(middle, half + 1)").alias("middle")),
            F.struct(F.col("head"), F.expr("concat(right(middle, rest), tail)").alias("tail"), F.expr("left(middle, long - rest)").alias("middle")),
        ))
        rows = written(split.select("word", "n", "size", halves), "split-groups")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct()


def group_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """The form of each ``word`` (with its count ``n``): its most frequent near word, if that occurs ``times`` as often.

    Of equally frequent near words, the first in code-point order counts.  Returns ``word``, ``form`` (null without),
    ``root`` (the last form reached from the word, else itself), ``n``, ``n_near`` (number of near words), ``form_n``.
    """
    vocabulary = written(vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.less") >= times * F.col("n")
    forms = written(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each round doubles the steps from a word to its root.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
