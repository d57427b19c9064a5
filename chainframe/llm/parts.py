"""Token ids of whole texts from the ids of their parts, each different part encoded once.

Byte-level tokenizers never put a visible character and white space after it into one token, so a
text has the tokens of its parts when it is cut before a space that follows a visible character.
Cutting, finding the different parts and putting the ids together run in Arrow.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The words of a text; each is encoded by itself.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for ASCII texts, where it is faster.
_SPLIT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: White space before a space; such a text isn't cut.
_DOUBLE_SPACE = "[\\x{09}-\\x{0D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}] "


@contextmanager
def no_collector() -> Iterator[None]:
    """Pauses the search for reference cycles, which would walk all remembered parts again and again."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def joined(parts: pa.BinaryArray, index: np.ndarray, rows: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """Bytes of ``parts[index]`` end to end, and where the rows that start at ``rows`` begin."""
    taken = parts.take(pa.array(index))
    return taken.buffers()[2] or pa.py_buffer(b""), np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1)[rows]


def words_of(part: str) -> list[str]:
    """The words of a part of a text."""
    if part[1:].isalpha() and (part[0] == " " or part[0].isalpha()):
        return [part]
    if part[-1:] in {".", ","} and part[1:-1].isalpha() and (part[0] == " " or part[0].isalpha()):
        return [part[:-1], part[-1]]
    return (_SPLIT_ASCII if part.isascii() else SPLIT).findall(part)


class TextEncoder:
    """Encodes texts with ``encode``, which gives words and their ids as 32-bit integers.

    At most about ``most`` parts and words are remembered from one batch to the next.
    """

    def __init__(self, encode: Callable[[Iterable[str]], Iterable[tuple[str, bytes]]], most: int = 400_000) -> None:
        self.encode, self.most, self.known = encode, most, {}

    def _learn(self, parts: set[str]) -> None:
        known = self.known
        several = {p: ws for p in parts if len(ws := words_of(p)) != 1 or ws[0] != p}
        words = {w for ws in several.values() for w in ws}.union(parts.difference(several))
        known.update(self.encode(words.difference(known)))
        known.update([(p, b"".join([known[w] for w in ws])) for p, ws in several.items()])

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        whole = pc.match_substring_regex(texts, _DOUBLE_SPACE)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = np.append(0, np.cumsum(cut.value_lengths())).astype(np.int64)
        coded = cut.flatten().dictionary_encode()
        index = np.array(coded.indices, np.int64)
        first = pc.if_else(whole, texts, coded.take(pa.array(starts[:-1])).cast(pa.string())).to_pylist()
        index[starts[:-1]] = len(coded.dictionary) + np.arange(len(first))
        with no_collector():
            parts = [" " + s for s in coded.dictionary.to_numpy(zero_copy_only=False)] + first
            if len(self.known) > self.most:
                self.known = {}
            if new := set(parts).difference(self.known):
                self._learn(new)
            data, offsets = joined(pa.array([self.known[p] for p in parts], pa.binary()), index, starts)
        return pa.ListArray.from_arrays(pa.array(offsets // 4), pa.Array.from_buffers(pa.int32(), int(offsets[-1]) // 4, [None, data]))
