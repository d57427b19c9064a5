"""The line labeller on documents made up for the tests."""

from chainframe.llm.line_labels import train


def test_late_lines_are_learned_from(spark):
    plain = [f"Line {i} has a few plain words." for i in range(60)]
    footer = [f"CALL NUMBER {i} RIGHT NOW" for i in range(30)]
    rows = [(i, "\n".join(plain + footer * (i % 2))) for i in range(20)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    upper = train(spark.createDataFrame(rows, "doc_id long, text string"), labels).weights[1]
    assert upper[0] > upper[1]
