"""Spelling variants against a version that compares each word with each other."""

import random

import pytest

from chainframe.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(n, letters, sizes, seed):
    draw = random.Random(seed)
    out = set()
    while len(out) < n:
        word = "".join(draw.choices(letters, k=draw.choice(sizes)))
        out.add(word)
        for _ in range(2):  # and some near it
            at = draw.randrange(len(word) or 1)
            word = word[:at] + draw.choice(["", draw.choice(letters), draw.choice(letters) + word[at : at + 1]]) + word[at + 1 :]
            out.add(word)
    return sorted(w for w in out if w)


@pytest.mark.parametrize("letters,sizes", [("ab", range(1, 9)), ("abcé", range(3, 9)), ("abcdefghijklmnopqrstuvwxyzé", range(6, 12)), ("a", [1, 2, 3, 9])])
def test_sorted_scan_finds_each_pair_once(letters, sizes):
    listed = made_up_words(min(300, len(letters) ** 5), letters, sizes, 5)
    found = list(spelling.near_pairs(listed))
    assert sorted(found) == [(i, j) for i, a in enumerate(listed) for j, b in enumerate(listed) if i < j and one_edit(a, b)]
    assert len(found) == len(set(found))


def plain_groups(counts):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = [best if best and counts[best] >= 5 * n else None, None, n, len(near), None]
    for w, row in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        row[1], row[4] = root, counts.get(row[0])
    return {w: tuple(row) for w, row in out.items()}


@pytest.mark.parametrize("most", [2, 20, 1000])
def test_groups_equal_plain_ones_however_the_list_is_split(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST", most)
    draw = random.Random(most)
    counts = {w: 5 ** draw.randrange(1, 8) + draw.randrange(2) for w in [*made_up_words(250, "abcé", range(6, 10), 1), "x" * 40, "x" * 41, "x" * 20 + "y" + "x" * 19]}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling.group_variants(table).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == plain_groups(counts)
    assert len(rows) == len(counts)


def test_words_are_runs_of_letters_and_rare_ones_are_left_out(spark):
    texts = [None, "", "Straße straSSe ÀÉîõöÿ×÷ abcdef1ghijkl tiny", "ABCDEF-abcdef " * 3, "GHIJKL"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    found = spelling.words(docs)
    assert sorted(r.word for r in found.where("doc_id = 2").collect()) == sorted(["straße", "strasse", "ÀÉîõöÿ×÷", "abcdef", "ghijkl"])
    assert {(r.word, r.n) for r in spelling.vocabulary(found).collect()} == {("abcdef", 7)}
    assert spelling.group_variants(spelling.vocabulary(found.limit(0))).count() == 0
