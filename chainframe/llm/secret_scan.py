"""Secrets in documents: fixed rules, and a character network for what the rules don't name.

A candidate is a run of key-like characters.  A small convolutional network reads all of it in
overlapping windows, each with the text around it, and the highest score counts.  It learns from labelled findings, has its outputs calibrated on findings kept
back from training, and its threshold is the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.llm.common import texts, written

#: Kind, pattern, the group whose length counts, and the least length.
RULES = [
    ("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [kind for kind, *_ in RULES]
#: The kind of spans that only the network finds.
LEARNED = "learned"

_HINTS = ("passw", "secret", "token", "api")
_KEY_LIKE = re.compile(r"[A-Za-z0-9+/_.=-]+")
BEFORE, INSIDE, AFTER = 20, 32, 12
WINDOW = BEFORE + INSIDE + AFTER


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the rules find, in order."""
    lower, spans = text.lower(), []
    for i, (_, pattern, group, least) in enumerate(RULES):
        if i or any(h in lower for h in _HINTS):
            spans += [(m.start(), i, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def candidates(text: str, least: int = 12) -> list[tuple[int, int]]:
    """Start and end of each run of ``least`` or more key-like characters."""
    return [m.span() for m in _KEY_LIKE.finditer(text) if m.end() - m.start() >= least]


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Start and end of the windows that cover a candidate, each overlapping half of the one before."""
    return [(a, min(end, a + INSIDE)) for a in range(start, max(end - INSIDE // 2, start + 1), INSIDE // 2)]


def context(text: str, start: int, end: int) -> str:
    """A window with the text before and after it, always ``WINDOW`` characters."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start:end].ljust(INSIDE) + text[end : end + AFTER].ljust(AFTER)


@dataclass
class CharNetwork:
    """Character vectors, one convolution with the maximum over places, and a calibrated output."""

    chars: np.ndarray
    filters: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    @staticmethod
    def codes(contexts: list[str]) -> np.ndarray:
        return np.minimum(np.array([[ord(c) for c in x] for x in contexts], np.int64).reshape(-1, WINDOW), 127)

    def _layers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = (len(self.filters) - 1) // self.chars.shape[1]
        seen = np.lib.stride_tricks.sliding_window_view(self.chars[codes], width, axis=1)
        seen = seen.transpose(0, 1, 3, 2).reshape(len(codes), -1, len(self.filters) - 1)
        sums = seen @ self.filters[:-1] + self.filters[-1]
        best = sums.argmax(1)
        return seen, best, np.maximum(np.take_along_axis(sums, best[:, None], 1)[:, 0], 0)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._layers(codes[i : i + 512])[2] @ self.out[:-1] + self.out[-1] for i in range(0, len(codes), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, contexts: list[str]) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.logits(self.codes(contexts)) + b, -30, 30)))

    @classmethod
    def fit(cls, contexts: list[str], labels: np.ndarray, recall: float = 0.95, passes: int = 6, seed: int = 7) -> CharNetwork | None:
        """Learns from labelled contexts, a fifth kept back for calibration; None without both labels."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(labels))
        codes, y = cls.codes(contexts)[order], np.asarray(labels, float)[order]
        cut = len(y) // 5
        if min(y[:cut].sum(), (1 - y[:cut]).sum(), y[cut:].sum(), (1 - y[cut:]).sum()) < 1:
            return None
        dims, width, n = 8, 5, 24
        net = cls(rng.normal(0, 0.5, (128, dims)), rng.normal(0, 0.2, (width * dims + 1, n)), rng.normal(0, 0.2, n + 1))
        state = [(np.zeros_like(p), np.zeros_like(p)) for p in (net.chars, net.filters, net.out)]
        step = 0
        for _ in range(passes):
            for at in range(cut, len(y), 64):
                step += 1
                grads = net._gradients(codes[at : at + 64], y[at : at + 64])
                for p, g, (m, v) in zip((net.chars, net.filters, net.out), grads, state):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        net._calibrate(net.logits(codes[:cut]), y[:cut], recall)
        return net

    def _gradients(self, codes: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen, best, top = self._layers(codes)
        error = (1 / (1 + np.exp(-np.clip(top @ self.out[:-1] + self.out[-1], -30, 30))) - y) / len(y)
        back = error[:, None] * self.out[:-1] * (top > 0)
        inputs = np.take_along_axis(seen, best[:, :, None], 1)
        filters = np.vstack([np.einsum("bn,bnk->kn", back, inputs), back.sum(0)])
        dims = self.chars.shape[1]
        to_chars = np.einsum("bn,kn->bnk", back, self.filters[:-1]).reshape(*back.shape, -1, dims)
        places = best[:, :, None] + np.arange(to_chars.shape[2])
        chars = np.zeros_like(self.chars)
        np.add.at(chars, codes[np.arange(len(codes))[:, None, None], places], to_chars)
        return chars, filters, np.append(top.T @ error, error.sum())

    def _calibrate(self, logits: np.ndarray, y: np.ndarray, recall: float) -> None:
        """Fits the output's scale to the kept labels, then sets the threshold."""
        a, b = 1.0, 0.0
        goal = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        for _ in range(300):
            error = 1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30))) - goal
            a, b = a - 0.1 * float((error * logits).mean()), b - 0.1 * float(error.mean())
        self.scale = (a, b)
        found = np.sort(1 / (1 + np.exp(-np.clip(a * logits[y > 0] + b, -30, 30))))
        self.threshold = float(found[int((1 - recall) * len(found) + 1e-9)])


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, the rules' ``spans``, and all ``candidates`` of each whole text, a row for each window.

    A row has its candidate's start and end.  It is labelled true if the window shares characters with a span.  Null and empty texts have neither.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans, found = [], []
            for text in frame["text"]:
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in rule_spans(text)])
                found.append([
                    {"start": a, "end": b, "context": context(text, c, d), "label": any(s["start"] < d and c < s["end"] for s in spans[-1])}
                    for a, b in candidates(text)
                    for c, d in windows(a, b)
                ])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans, "candidates": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind string, start long, end long>>, candidates array<struct<start long, end long, context string, label boolean>>"
    return texts(docs).mapInPandas(run, schema)


def train(findings: DataFrame, most: int = 6000, recall: float = 0.95) -> CharNetwork | None:
    """A network from at most ``most`` different findings (``context``, ``label``), the same ones at each run.

    Both labels get half of them, or one gets what the other leaves: secrets are rare among candidates.
    """
    different = written(findings.select("context", "label").distinct(), "different-findings")
    order = [F.xxhash64("context"), F.col("context")]
    some = pd.concat([different.where(F.col("label") == label).orderBy(*order).limit(most).toPandas() for label in (True, False)])
    some = some.iloc[np.argsort(some.groupby("label").cumcount(), kind="stable")[:most]]
    return CharNetwork.fit(list(some["context"]), some["label"].to_numpy(bool), recall)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; code points, end exclusive) of secrets in each text.

    ``findings`` are labelled contexts to learn from; by default candidates labelled by the rules.  Where
    they lack one of the labels, the rules work alone.  Spans are in order of start, then kind.
    """
    found = written(scan(docs), "secret-candidates")
    if findings is None:
        findings = found.select(F.explode("candidates").alias("c")).select("c.context", "c.label")
    network = train(findings)
    order = {k: i for i, k in enumerate([*KINDS, LEARNED])}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, c) for i, cs in enumerate(frame["candidates"]) for c in cs]
            scores = network.probability([c["context"] for _, c in rows]) if network else []
            spans, best = [list(s) for s in frame["spans"]], {}
            for (i, c), score in zip(rows, scores):
                key = i, c["start"], c["end"]
                best[key] = max(best.get(key, 0), 2 if c["label"] else score)  # 2: the rules have it
            for (i, start, end), score in best.items():
                if network.threshold <= score < 2:
                    spans[i].append({"kind": LEARNED, "start": start, "end": end})
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": [sorted(s, key=lambda x: (x["start"], order[x["kind"]])) for s in spans]})

    return found.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind string, start long, end long>>")
