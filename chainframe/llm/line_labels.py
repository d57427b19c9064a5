"""Quality rules: counts per document, and lines labelled content or boilerplate in sequence.

A linear-chain conditional random field sees each line's shape and its neighbours' labels; the
Viterbi path marks every line, and a document stays if enough of its words are content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.llm.common import texts

SYMBOLS, SPACE = "#*$%&|<>", " \t\n\v\f\r"
FEATURES = 9


def count_text(text: str) -> dict[str, int]:
    """Words (runs without ASCII white space), their characters, symbols, repeated lines and repeated words."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return {
        "n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACE)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(words),
    }


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of three words that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, n, until = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            n += at + 3 - max(at, until)
            until = at + 3
    return n


def line_features(lines: list[str]) -> np.ndarray:
    """The shape of each line of a document."""
    rows, seen = [], set()
    for line in lines:
        words, n = line.split(), max(len(line), 1)
        rows.append((
            1.0, line.isupper(), min(1.0, 5 * sum(map(line.count, SYMBOLS)) / n), min(1.0, 5 * line.count("!") / n),
            sum(map(eq, words, words[1:])) / max(len(words), 1), len(words) < 5, line in seen, line[-1:] in ".?!:;\"", len(set(words)) / max(len(words), 1),
        ))
        seen.add(line)
    return np.array(rows, float).reshape(-1, FEATURES)


@dataclass
class LineField:
    """Weights of a two-label chain (0 boilerplate, 1 content): features by label, and label by next label."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of a document's lines."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        back, a, b = [], 0.0, 0.0
        for i, (x, y) in enumerate((features @ self.weights).tolist()):
            if i:
                from0, from1 = b + to0 > a + stay0, b + stay1 >= a + to1
                back.append((from0, from1))
                a, b = (b + to0 if from0 else a + stay0), (b + stay1 if from1 else a + to1)
            a, b = a + x, b + y
        path = [int(b >= a)] if len(features) else []
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, int]], passes: int = 150, rate: float = 0.3) -> LineField:
        """Gradient ascent on the likelihood of documents whose lines all have one given label."""
        n = max((len(x) for x, _ in documents), default=0)
        x, there = np.zeros((len(documents), n, FEATURES)), np.zeros((len(documents), n))
        for i, (rows, _) in enumerate(documents):
            x[i, : len(rows)], there[i, : len(rows)] = rows, 1
        labels = np.eye(2)[[y for _, y in documents]].reshape(-1, 2)
        share = labels.sum(0) / max(len(labels), 1)
        weight = (labels @ (0.5 / np.maximum(share, 1e-3)))[:, None] * there / max(there.sum(), 1)  # either label counts alike
        field = cls(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
        for _ in range(passes):
            one, two = field._expected(x, there)
            field.weights += rate * 10 * (np.einsum("dn,dnf,dl->fl", weight, x, labels) - np.einsum("dn,dnf,dnl->fl", weight, x, one))
            pairs = labels[:, :, None] * labels[:, None, :]
            field.moves += rate * (np.einsum("dn,dij->ij", weight[:, 1:], pairs) - np.einsum("dn,dnij->ij", weight[:, 1:], two))
        return field

    def _expected(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each line's label, and of each pair of neighbours' labels."""
        score, move = np.exp(np.clip(x @ self.weights, -20, 20)), np.exp(self.moves)
        ahead, behind = np.ones_like(score), np.ones_like(score)
        for t in range(score.shape[1]):
            ahead[:, t] = score[:, t] * (ahead[:, t - 1] @ move if t else 1)
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(score.shape[1] - 2, -1, -1):
            step = (score[:, t + 1] * behind[:, t + 1]) @ move.T
            behind[:, t] = np.where(there[:, t + 1, None] > 0, step / step.sum(1, keepdims=True), 1)
        one = ahead * behind
        two = ahead[:, :-1, :, None] * move * (score * behind)[:, 1:, None, :]
        return one / one.sum(2, keepdims=True), two / np.maximum(two.sum((2, 3), keepdims=True), 1e-300)


def _lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip(SPACE)]


def train(docs: DataFrame, labels: DataFrame, most: int = 3000, lines: int = 40) -> LineField:
    """Learns from all lines of at most ``most`` labelled documents (``doc_id``, ``quality``).

    Long texts are cut into sequences of ``lines`` lines, with features from the whole text.
    All lines of a document of quality 0 count as boilerplate, all of quality 1 as content.
    """
    some = labels.select("doc_id", "quality").where("quality is not null and doc_id is not null").dropDuplicates(["doc_id"])
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"quality": frame["quality"], "rows": [line_features(_lines(t)).astype(np.float32).tobytes() for t in frame["text"]]})

    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(some), "doc_id").select("quality", "text")
    table = rows.mapInPandas(run, "quality int, rows binary").toPandas()
    whole = [(np.frombuffer(r, np.float32).reshape(-1, FEATURES), int(q > 0)) for q, r in zip(table["quality"], table["rows"])]
    return LineField.fit([(x[at : at + lines], y) for x, y in whole for at in range(0, len(x), lines)])


def judge(docs: DataFrame, field: LineField, least_content: float = 0.5) -> DataFrame:
    """Counts, the share of words in content lines, and whether each document stays.

    ``failed`` marks under 50 words, or more than half in repeated windows of three words; such documents go.  The others
    stay if ``content`` reaches ``least_content``.  Null and empty texts have no words, content 0.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                lines = _lines(text)
                sizes = [len(line.split()) for line in lines]
                marked = sum(n for n, label in zip(sizes, field.decode(line_features(lines))) if label)
                rows.append(count_text(text) | {"content": marked / max(sum(sizes), 1)})
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=[*counts, "content"])], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    out = texts(docs).mapInPandas(run, f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, content double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("failed", failed).withColumn("kept", ~F.col("failed") & (F.col("content") >= least_content))
