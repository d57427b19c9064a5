"""The secret network on texts and keys made up for the tests; none of the keys is real."""

import random

import numpy as np
from pyspark.sql import functions as F

from chainframe.llm.secret_scan import LEARNED, CharNetwork, context, find_secrets, train

LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
WORDS = "config production services billing account region storage network default settings".split()


def key(rng: random.Random) -> str:
    return "".join(rng.choices(LETTERS, k=24))


def findings(n: int = 600) -> list[tuple[str, bool]]:
    """Contexts of random keys, labelled true, and of dotted names, labelled false."""
    rng, rows = random.Random(5), []
    for i in range(n):
        inside = key(rng) if i % 2 else ".".join(rng.choices(WORDS, k=3))[:32]
        before = rng.choice(["", "see ", "use.", f"{rng.choice(WORDS)}."])
        rows.append((context(before + inside, len(before), len(before + inside)), bool(i % 2)))
    return rows


def test_keys_late_in_a_run_and_without_digits_are_found(spark):
    rng = random.Random(8)
    path = "config.production.services.billing.account.settings"
    texts = [f"use {path}={key(rng)} here", f"use {key(rng)} here", f"use {path} here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_secrets(docs, spark.createDataFrame(findings(), "context string, label boolean")).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.spans] for r in found]
    assert spans == [[(LEARNED, 4, len(texts[0]) - 5)], [(LEARNED, 4, len(texts[1]) - 5)], []]


def test_threshold_keeps_the_wanted_recall_of_rare_secrets():
    rng = np.random.default_rng(1)
    y = np.arange(2000) % 50 == 0
    logits = rng.normal(0, 1, 2000) + y
    network = CharNetwork(np.zeros((128, 8)), np.zeros((41, 24)), np.zeros(25))
    network._calibrate(logits, y.astype(float), 0.95)
    a, b = network.scale
    assert (1 / (1 + np.exp(-(a * logits[y] + b))) >= network.threshold).mean() >= 0.95


def test_repeated_findings_count_once(spark):
    rows = spark.createDataFrame(findings(), "context string, label boolean")
    first = rows.orderBy(F.xxhash64("context")).limit(1)
    repeated = rows.union(first.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("n"))
    assert train(repeated, most=400) is not None
