"""Repeated passages on rows made up for the tests."""

import random

from chainframe.llm.line_dedup import drop_repeated_lines


def result(spark, rows, **more):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return [(r.doc_id, r.text) for r in drop_repeated_lines(docs, **more).orderBy("doc_id").collect()]


def line(seed: int, n: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_later_copies_of_long_runs_go(spark):
    passage = "\n".join(line(i) for i in range(5)) + "\n" + line(99, 3)
    rows = [(1, f"{line(10)}\n{passage}\n{line(11)}"), (2, f"{line(12)}\n\n{passage}\n{line(13)}"), (3, passage), (4, line(20, 60)), (5, f"x\n{line(20, 60)}")]
    assert result(spark, rows) == [rows[0], (2, f"{line(12)}\n\n{line(13)}"), (3, ""), rows[3], (5, "x")]


def test_short_runs_and_odd_rows_stay(spark):
    short = "\n".join(line(i) for i in range(4))
    rows = [(1, short), (2, f"{short}\n{line(9)}"), (3, None), (4, ""), (5, "\n\n"), (None, "a"), (None, None)]
    assert sorted(result(spark, rows), key=str) == sorted(rows, key=str)


def test_repeats_inside_a_text_and_repeated_rows(spark):
    passage = "\n".join(line(i) for i in range(5))
    rows = [(1, f"{passage}\nmiddle\n{passage}"), (2, line(7, 70)), (2, line(7, 70)), (3, line(7, 70))]
    assert result(spark, rows) == [(1, f"{passage}\nmiddle"), rows[1], rows[2], (3, "")]


def test_rows_without_ids_lose_passages_too(spark):
    passage = "\n".join(line(i) for i in range(5))
    left = result(spark, [(None, f"{passage}\nfirst"), (None, f"{passage}\nsecond"), (1, f"{passage}\nthird")])
    assert sum(passage in text for _, text in left) == 1
    assert sorted(text.split("\n")[-1] for _, text in left) == ["first", "second", "third"]


def test_every_long_run_is_found(spark):
    """No run of min_words words stands in a later text where its first copy's text has it too."""
    rng = random.Random(3)
    pool = [line(i, rng.randrange(1, 9)) for i in range(30)]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.1 else pool[(i * 7 + j) % 30] for j in range(rng.randrange(1, 25)))) for i in range(40)]
    seen, left = set(), dict(result(spark, rows, min_words=12))
    for i, text in rows:
        lines = text.split("\n")
        sizes = [len(x.split()) for x in lines]
        kept = left[i].split("\n") if left[i] else []
        for a in range(len(lines)):
            b = next((b for b in range(a + 1, len(lines) + 1) if sum(sizes[a:b]) >= 12), None)
            if b and tuple(lines[a:b]) in seen:
                assert len(kept) < len(lines)
            if b:
                seen.add(tuple(lines[a:b]))


def plain(rows, min_words):
    """Texts left when each window of ``min_words`` is compared with all earlier ones, and its match with the first is followed both ways."""
    texts = {i: [(at, x.strip(" ")) for at, x in enumerate(text.split("\n")) if x.split()] for i, text in sorted(rows)}
    first, gone = {}, {i: set() for i in texts}
    for i, lines in texts.items():
        for a in range(len(lines)):
            b = next((b for b in range(a + 1, len(lines) + 1) if sum(len(x.split()) for _, x in lines[a:b]) >= min_words), None)
            if b is None:
                break
            j, c = first.setdefault(tuple(x for _, x in lines[a:b]), (i, a))
            if (j, c) == (i, a):
                continue
            source, apart = texts[j], a - c
            while a > max(apart, 0) and lines[a - 1][1] == source[a - 1 - apart][1]:
                a -= 1
            while b < len(lines) and b - apart < len(source) and lines[b][1] == source[b - apart][1]:
                b += 1
            gone[i].update(at for at, _ in lines[a:b])
    return [(i, "\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone[i])) for i, text in sorted(rows)]


def test_dropped_and_kept_lines_match_a_plain_version(spark):
    """Few different lines, so that passages overlap, repeat within a text, and share their first lines but not their neighbours."""
    rng = random.Random(11)
    pool = [line(i, rng.randrange(1, 9)) for i in range(25)] + ["", "  "]
    passages = [[rng.choice(pool) for _ in range(rng.randrange(2, 9))] for _ in range(12)]
    rows = [(i, "\n".join(x for _ in range(rng.randrange(1, 6)) for x in (rng.choice(passages) if rng.random() < 0.6 else rng.choices(pool, k=3)))) for i in range(150)]
    expected = plain(rows, 12)
    assert 20 < sum(a != b for a, b in zip(rows, expected)) < 150
    assert result(spark, rows, min_words=12) == expected


def test_empty_table(spark):
    assert result(spark, []) == []
