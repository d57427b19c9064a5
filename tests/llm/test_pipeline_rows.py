"""Near copies among rows with missing and repeated ids, made up for the tests."""

import random

from corpus_pipeline import drop_near_copies


def words(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = map(words, range(4))
    rows = [(1, a), (1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def test_other_columns_stay_as_they_are(spark):
    rows = [(1, "one text of a few words", 5, 6, 7), (2, "one text of a few words", 8, 9, 10), (3, "something else entirely, in other words", None, 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, `a.b` int, `key` int")
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
