"""Text quality by nearest-neighbour voting among labelled latent-semantic vectors.

A text's terms are its trigrams of character classes (letters, capitals, digits, kinds of
punctuation) and how often a word repeats the one before.  The singular value decomposition of the
labelled texts' term table gives a few latent dimensions.  The labelled vectors, a bounded sample,
go to every task; each document is compared with all of them in blocks of exact cosine products, and the
nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.llm.common import texts

_CLASSES = ["\t\n\v\f\r", " ", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", ";:'\"()?-", "!", "|", "#$%&*+/<=>@[\\]^_`{}~"]
_CLASS = np.full(256, 2, np.int32)  # bytes of other letters count as small letters
for _i, _chars in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i
_N = len(_CLASSES)
#: Terms of a text: trigrams of classes, and repeated words.
TERMS = _N**3 + 1
_CHUNK = 1 << 22


def terms(text: str) -> np.ndarray:
    """A text's term weights: logarithms of its trigram shares, and its share of repeated words."""
    raw, words = text.encode("utf-8", "replace"), text.split()
    counts = np.zeros(TERMS)
    for at in range(0, len(raw), _CHUNK):
        c = _CLASS[np.frombuffer(raw[at : at + _CHUNK + 2], np.uint8)]
        counts[:-1] += np.bincount(c[:-2] * (_N * _N) + c[1:-1] * _N + c[2:], minlength=TERMS - 1) if len(c) > 2 else 0
    weights = np.log1p(1000 * counts / max(len(raw), 1))
    weights[-1] = 20 * sum(map(eq, words, words[1:])) / (len(words) + 10)  # few words prove little
    return weights.astype(np.float32)


@dataclass
class NeighbourVote:
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    def latent(self, rows: np.ndarray) -> np.ndarray:
        x = (rows - self.mean) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among each row's nearest neighbours; 0.5 where there are none."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.latent(rows) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6)
        return np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1)


def train(docs: DataFrame, labels: DataFrame, most: int = 6000, dimensions: int = 40) -> NeighbourVote:
    """Learns from at most ``most`` documents with a label (``doc_id``, ``quality`` 0 or 1).

    The same labels are chosen at each run, by a hash.  Null labels, ids and texts aren't used.  Where no document has a
    label, every text scores 0.5.
    """
    some = labels.select("doc_id", "quality").where("quality is not null and doc_id is not null").dropDuplicates(["doc_id"])
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"quality": frame["quality"], "terms": [terms(t).astype(np.float16).tobytes() for t in frame["text"]]})

    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(some), "doc_id").select("quality", "text")
    table = rows.mapInPandas(run, "quality int, terms binary").toPandas()
    if table.empty:
        return NeighbourVote(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    x = np.stack([np.frombuffer(t, np.float16) for t in table["terms"]]).astype(np.float32)
    mean = x.mean(0)
    _, axes = np.linalg.eigh((x - mean).T @ (x - mean))  # the right singular vectors, the largest last
    model = NeighbourVote(mean, np.ascontiguousarray(axes[:, -dimensions:]), np.zeros(0), table["quality"].to_numpy(np.float32))
    model.vectors = model.latent(x)
    return model


def score(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher where label 1 is likelier.  Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name.lower() != "score"]

    names = [f.name for f in kept]

    def run(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame.columns = names
            blocks = [np.stack([terms(t or "") for t in frame["text"][at : at + 256]]) for at in range(0, len(frame), 256)]
            yield frame.assign(score=np.concatenate([shared.value.scores(b) for b in blocks]) if blocks else [])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["score double"])
    # mapInPandas takes no column names with dots, so columns go in by place.
    return docs.drop("score").toDF(*[f"c{i}" for i in range(len(kept))]).mapInPandas(run, schema)


def score_texts(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``doc_id`` and ``score`` of each document."""
    return score(texts(docs), model).drop("text")
