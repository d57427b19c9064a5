"""Counts of a text's words, distinct words, capitals, characters and symbols in one pass over its UTF-8 bytes.

A table gives for each byte what it adds and whether a word goes on, so a word begins where the state
changes.  All bytes of a batch take that step at once, in numpy.  The words' places then go into a hash
table; a word counts as known only if its bytes equal those of the word in the slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainframe.llm.common import slices

#: What a byte can be: part of a word, the first byte of a character, a capital, a symbol.
IN_WORD, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8
SPACE, SYMBOLS = b"\x20\x09\x0a\x0b\x0c\x0d", b"#$%&*|"
COUNTS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")

_BYTES = np.arange(256)
TABLE = (
    IN_WORD * ~np.isin(_BYTES, list(SPACE)) + CHARACTER * (_BYTES & 0xC0 != 0x80)
    + CAPITAL * ((_BYTES >= ord("A")) & (_BYTES <= ord("Z"))) + SYMBOL * np.isin(_BYTES, list(SYMBOLS))
).astype(np.uint8)

#: Longer words are compared as bytes objects instead of by pieces of eight bytes.
LONGEST = 64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _owners(pieces: np.ndarray, starts: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One word for each different (text, word), by inserting all into a table with open addressing.

    Equal words try the same slots in the same rounds, so all of them meet the one that took the slot.
    """

    def piece(words: np.ndarray, k: int) -> np.ndarray:
        return pieces[starts[words] + 8 * k] & _MASKS[np.minimum(lengths[words] - 8 * k, 8)]

    everyone = np.arange(len(starts))
    key = (text.astype(np.uint64) << np.uint64(8)) + lengths.astype(np.uint64)
    longer, k = everyone, 0
    while len(longer):
        mixed = (key[longer] ^ piece(longer, k)) * _MIX
        key[longer] = mixed ^ (mixed >> np.uint64(29))
        k += 1
        longer = longer[lengths[longer] > 8 * k]
    size = 1 << max(4, (2 * len(starts)).bit_length())
    slots = np.full(size, -1, np.int32)
    slot = (key * _MIX >> np.uint64(20)).astype(np.int64) & (size - 1)
    left = everyone
    while len(left):
        free = left[slots[slot[left]] < 0]
        slots[slot[free]] = free
        owner = slots[slot[left]]
        same = (text[left] == text[owner]) & (lengths[left] == lengths[owner])
        check, k = np.flatnonzero(same), 0
        while len(check):
            equal = piece(left[check], k) == piece(owner[check], k)
            same[check[~equal]] = False
            k += 1
            check = check[equal]
            check = check[lengths[left[check]] > 8 * k]
        left = left[~same]
        slot[left] = (slot[left] + 1) & (size - 1)
    return slots[slots >= 0]


def count(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """The counts of each text, by the names in COUNTS; a null has none of anything."""
    texts = texts.fill_null("")
    cuts = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[cuts[0] : cuts[-1]]
    cuts = cuts - cuts[0]
    does = TABLE[raw]

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, cuts))

    inside = np.append(does & IN_WORD, 0).astype(bool)
    before = np.append(False, inside[:-1])
    before[cuts] = False  # each text starts outside a word
    starts = np.flatnonzero(inside & ~before)
    stops = ~inside
    stops[cuts] = True  # and ends any word
    ends = np.flatnonzero(stops)
    lengths = ends[np.searchsorted(ends, starts, "right")] - starts
    text = np.searchsorted(cuts, starts, "right") - 1

    padded = np.append(raw, np.zeros(8, np.uint8))
    pieces = np.ndarray(len(raw) + 1, np.dtype("<u8"), padded, strides=(1,))  # the eight bytes from each place on
    short = lengths <= LONGEST
    kinds = text[short][_owners(pieces, starts[short], lengths[short], text[short])]
    distinct = np.bincount(kinds, minlength=len(texts))
    for t, _ in {(t, raw[a : a + n].tobytes()) for t, a, n in zip(text[~short], starts[~short], lengths[~short])}:
        distinct[t] += 1
    flags = (np.flatnonzero(does & kind) for kind in (CAPITAL, CHARACTER, SYMBOL))
    return dict(zip(COUNTS, (per_text(starts), distinct, *map(per_text, flags))))


def with_counts(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` without ``text``, and the text's counts."""
    kept = [f for f in docs.schema if f.name != "text" and f.name not in COUNTS]

    def run(batches: Iterator[pa.RecordBatch], names: tuple[str, ...] = tuple(f.name for f in kept)) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = count(batch.column("text"))
            columns = [*(batch.column(c) for c in names), *(pa.array(n, pa.int64()) for n in counts.values())]
            yield pa.RecordBatch.from_arrays(columns, [*names, *counts])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{c} long" for c in COUNTS])
    return docs.select(*[f"`{f.name}`" for f in kept], "text").mapInArrow(run, schema)
