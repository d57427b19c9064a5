"""The filter audit against a version that applies the filters one by one to each document."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from chainframe.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def plain_audit(docs, labels):
    """Apply the filters one after another to each document."""
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    fails = []
    for i, source, text in docs:
        w, d, c, n, s = plain_counts(text)
        copy = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, _, t in docs)
        fails.append("".join(f for f, x in zip("ABCDE", (w < 200, 100 * d < 50 * w, 100 * c > 2 * n, s > 0, copy)) if x))
    out, shapley = {}, Counter()
    for part in {s or "" for _, s, _ in docs}:
        mine = [(i, f) for (i, s, _), f in zip(docs, fails) if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order):
                gone = [(i, f) for i, f in left if name in f]
                failing = sum(name in f for _, f in mine)
                left = [x for x in left if name not in x[1]]
                shapley[part, name] += len(gone)
                out[part, order, step + 1] = (len(left), len(gone), failing - len(gone), sum(f == name for _, f in mine),
                                              sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in out.items()}


def audited(spark, docs, labels):
    docs = spark.createDataFrame(docs, "doc_id long, source string, text string").selectExpr("*", "1 as part", "2 as n_words", "3 as n", "'x' as digest")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return filter_audit.audit(filter_audit.failures(docs, labels)).collect()


def test_no_documents_give_no_rows(spark):
    assert audited(spark, [], []) == []
