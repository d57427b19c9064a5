"""Quality scores on held-out labels and odd rows, and the mix of documents by source."""

from collections import Counter

from pyspark.sql import functions as F

from chainframe.llm import mixing, quality
from chainframe.llm.jobs import held_out


def test_held_out_labels_are_told_apart(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_texts(docs, quality.train(docs, labels.where(~held_out())))
    rows = scored.join(labels.where(held_out() & F.col("quality").isNotNull()), "doc_id").select("quality", "score").collect()
    assert {r.quality for r in rows} == {0, 1}
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)


def test_without_labels_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "some words", 7), (2, None, 8), (2, "", 9), (None, "x" * 100_000, None)], "doc_id long, text string, `a.b` int")
    for labels in ([], [(1, None), (None, 1), (99, 1)]):
        model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = quality.score(docs, model).collect()
        assert [r.score for r in rows] == [0.5] * 4 and sorted(str(r[2]) for r in rows) == ["7", "8", "9", "None"]


def test_odd_texts_and_empty_tables_get_scores(spark):
    rows = [(i, "plain words in a row " * 5 if i % 2 else "$$ ## buy buy buy " * 5) for i in range(20)]
    docs = spark.createDataFrame([*rows, (20, None), (21, ""), (22, "buy " * 200_000), (22, "buy")], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int"))
    scores = quality.score_texts(docs, model).collect()
    assert len(scores) == 24 and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_texts(docs.limit(0), model).collect() == []


def test_mixed_rows_are_the_counted_copies(spark):
    """The rows of the mix are those that ``mix_sizes`` counts, with all their columns."""
    docs = spark.createDataFrame([(i, "abc"[i % 3 * (i % 2)], "word " * (i % 9), i) for i in range(300)] + [(300, None, "a b", 0), (301, "a", None, 1)], "doc_id long, source string, text string, `a.b` long")
    sizes = {r.doc_id: r.copies for r in mixing.mix_sizes(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in sizes.items() if n})
