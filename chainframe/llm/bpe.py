"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each partition.

Spark deals out the documents; a task keeps the merge table in an in-process DuckDB.  A word's
tokens are rows (word, position, token).  One step of the recursion joins neighbours with the merge
table and contracts each word's leftmost pair of the lowest rank; a word leaves the recursion when
no pair is left.  A task encodes each different word once and builds the documents from those.
Decoding joins tokens with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from chainframe.llm.common import slices, texts
from chainframe.llm.parts import TextEncoder, joined

#: Words of more bytes than this take LONG_WORDS, which contracts equal pairs together.
LONG = 200
#: Words of more bytes than this are merged pair by pair from a heap: each step of a query reads the whole word.
VERY_LONG = 2000
#: Bytes of text, and words, that a task encodes at a time.
SLICE, GROUP = 4 << 20, 20_000
#: Parts of texts that a task remembers, at some 250 bytes each.
REMEMBERED = 600_000

# A row is a token at the position of its last byte, with its right neighbour `nid` of `step` bytes.
# `best` packs a word's lowest rank, its leftmost position and the neighbour's length in one integer.
WORDS = """
with recursive t(word, pos, id, step, nid, rank, done) as (
  select word, pos, id, step, nid, rank, false from tokens
  union all
  select word, pos, id, step, nid, case when same then rank else merged end, done
  from (
    select t.word, t.pos, t.rank, best is null as done, best is null or (t.pos <> spot + width and t.pos + t.step <> spot) as same,
           case when t.pos = spot + width then made else t.id end as id,
           case when t.step > 0 and t.pos + t.step = spot then t.step + width else t.step end as step,
           case when t.step > 0 and t.pos + t.step = spot then made else t.nid end as nid
    from t left join (
      select word, best, (best >> 40)::int as made, ((best >> 20) & 1048575)::int as spot, (best & 1048575)::int as width
      from (select word, min((rank::bigint << 40) | (pos::bigint << 20) | step) as best
            from t where not done and rank is not null group by word)
    ) as b on t.word = b.word
    where not t.done and (best is null or t.pos <> spot)
  ) left join merges on pair = case when not same then (id::bigint << 20) | nid end
)
select word, list(id order by pos) as ids from t where done group by word
"""

# `settled` tokens are parts of higher-ranked tokens only, so nothing comes between contracting one
# of their pairs and the next: a step contracts them all, every other one where pairs overlap.
LONG_WORDS = """
with recursive t(word, pos, id, done) as (
  select word, pos, id, false from tokens
  union all
  select word, pos, case when hit then merged else id end, best is null
  from (
    select *, coalesce(lag(hit) over (partition by word order by pos), false) as taken
    from (
      select *, low and row_number() over (partition by word, low, run order by pos) % 2 = 1 as hit
      from (
        select *, row_number() over (partition by word order by pos)
                  - row_number() over (partition by word, low order by pos) as run
        from (
          select *, coalesce(merged = best and (settled or pos = min(case when merged = best then pos end)
                             over (partition by word)), false) as low
          from (
            select word, pos, id, merged, settled, min(merged) over (partition by word) as best
            from (select word, pos, id, lead(id) over (partition by word order by pos) as nid from t where not done)
            left join merges on pair = (id::bigint << 20) | nid
          )
        )
      )
    )
  )
  where not taken
)
select word, list(id order by pos) as ids from t where done group by word
"""

DECODE = """
select run, string_agg(bytes, '' order by pos) as bytes from tokens join vocabulary using (id) group by run
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64 and a number in each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})


class WordEncoder:
    """Encodes words by the ranks with the recursive queries."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        used = np.full(max(ranks.values()) + 1, 1 << 40)
        np.minimum.at(used, left, merged)
        np.minimum.at(used, right, merged)
        of_bytes = dict(zip((left << 20 | right).tolist(), merged.tolist()))
        #: Rank of each pair of byte tokens; -1 where there is none.
        self.byte_pairs = np.array([[of_bytes.get(int(a) << 20 | int(b), -1) for b in self.bytes] for a in self.bytes], np.int32)
        self.db = _connect()
        table = pa.table({"pair": left << 20 | right, "merged": merged.astype(np.int32), "settled": used[merged] > merged})
        self.db.register("given", table)
        self.db.sql("create table merges as from given")

    def __call__(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its token ids, as 32-bit integers."""
        short, long = [], []
        for w in words:
            raw = w.encode()
            if (rank := self.ranks.get(raw)) is not None:
                yield w, rank.to_bytes(4, "little")
            elif len(raw) > VERY_LONG:
                yield w, self._merge_by_heap(raw)
            else:
                (long if len(raw) > LONG else short).append((w, raw))
        for group, query, size in ((short, WORDS, GROUP), (long, LONG_WORDS, 100)):
            for at in range(0, len(group), size):
                yield from self._merge(group[at : at + size], query)

    def _merge_by_heap(self, raw: bytes) -> bytes:
        """Token ids of one word; the heap gives the pair of the lowest rank, and of equal ones the leftmost."""
        n, rank_of = len(raw), self.ranks.get
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the token that starts at a byte; 0: no token starts there
        pairs = [(rank, at, at + 2) for at in range(n - 1) if (rank := rank_of(raw[at : at + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, at, end = heappop(pairs)
            middle = ends[at]
            if not middle or middle >= n or ends[middle] != end:
                continue  # one of its tokens is part of a longer one by now
            ends[at], ends[middle] = end, 0
            if end < n:
                before[end] = at
                if (rank := rank_of(raw[at : ends[end]])) is not None:
                    heappush(pairs, (rank, at, ends[end]))
            if (left := before[at]) >= 0 and (rank := rank_of(raw[left:end])) is not None:
                heappush(pairs, (rank, left, end))
        return np.array([self.ranks[raw[at:end]] for at, end in enumerate(ends) if end], "<i4").tobytes()

    def _merge(self, group: list[tuple[str, bytes]], query: str) -> Iterator[tuple[str, bytes]]:
        n = np.array([len(raw) for _, raw in group])
        text = np.frombuffer(b"".join(raw for _, raw in group), np.uint8)
        ids, rank = self.bytes[text], np.append(self.byte_pairs[text[:-1], text[1:]], -1)
        ends = np.cumsum(n)
        pos = np.arange(len(ids)) - np.repeat(ends - n, n)
        neighbour = np.append(ids[1:], -1)
        neighbour[ends - 1] = rank[ends - 1] = -1
        self.db.register("tokens", pa.table({
            "word": np.repeat(np.arange(len(group), dtype=np.int32), n), "pos": pos.astype(np.int32), "id": ids,
            "step": (neighbour >= 0).astype(np.int32), "nid": neighbour.astype(np.int32), "rank": pa.array(rank, mask=rank < 0),
        }))
        out = self.db.sql(query).to_arrow_table().combine_chunks()
        lists = out["ids"].combine_chunks()
        raw, cuts = np.asarray(lists.flatten()).astype("<i4").tobytes(), np.append(0, np.cumsum(lists.value_lengths())) * 4
        for word, a, b in zip(out["word"].to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            yield group[word][0], raw[a:b]


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of each whole text: ``doc_id``, ``ids`` (array of int).

    A null or empty text has no ids.  Repeated rows are encoded alike; columns other than
    ``doc_id`` and ``text`` are not read.  Runs of letters of any length are encoded in time
    close to proportional to their length.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch], ranks: Broadcast = ranks) -> Iterator[pa.RecordBatch]:
        encode_texts = TextEncoder(WordEncoder(ranks.value), REMEMBERED)
        for batch in slices(batches, "text", SLICE):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), encode_texts(batch.column("text"))], ["doc_id", "ids"])

    return texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(rows: DataFrame, rank_file: str) -> DataFrame:
    """The columns of ``rows`` with ``ids`` replaced by ``decoded``, the bytes these ids stand for.

    Null ids decode to no bytes; an id outside the vocabulary is an error.
    """
    ranks = rows.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kept = [f for f in rows.schema if f.name not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch], ranks: Broadcast = ranks, names: tuple[str, ...] = tuple(f.name for f in kept)) -> Iterator[pa.RecordBatch]:
        db = _connect()
        # Each byte as the character of that number, so that bytes can be joined as text.
        db.register("given", pa.table({"id": pa.array(ranks.value.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks.value]}))
        db.sql("create table vocabulary as from given")
        opens = np.zeros(max(ranks.value.values()) + 1, bool)
        opens[[r for t, r in ranks.value.items() if t[:1] == b" "]] = True
        for batch in slices(batches, "ids", 32 << 20):
            runs, rows = _runs(batch.column("ids"), opens)
            coded = runs.dictionary_encode()
            parts: list[bytes] = [b""] * len(coded.dictionary)
            for at in range(0, len(parts), 80_000):
                some = coded.dictionary.slice(at, 80_000)
                n = np.array(pc.binary_length(some)) // 4
                ids = np.frombuffer(b"".join(some.to_pylist()), "<i4")
                db.register("tokens", pa.table({"run": np.repeat(np.arange(at, at + len(n)), n), "pos": np.arange(len(ids)), "id": ids}))
                out = db.sql(DECODE).to_arrow_table()
                for run_at, text in zip(out["run"].to_pylist(), out["bytes"].to_pylist()):
                    parts[run_at] = text.encode("latin-1")
            data, offsets = joined(pa.array(parts, pa.binary()), np.array(coded.indices), rows)
            decoded = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(offsets.tobytes()), data])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), decoded], [*names, "decoded"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["decoded binary"])
    return rows.select(*[f.name for f in kept], "ids").mapInArrow(run, schema)


def _runs(lists: pa.ListArray, opens: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The ids cut where a row or a word begins, as bytes, and the first run of each row."""
    ids = np.ascontiguousarray(lists.flatten(), "<i4")
    if len(ids) and (ids.min() < 0 or ids.max() >= len(opens)):
        raise ValueError(f"token ids must lie in 0 to {len(opens) - 1}")
    rows = np.append(0, np.cumsum(lists.value_lengths().fill_null(0)))
    cut = np.append(opens[ids], True)
    cut[rows] = True
    cuts = np.flatnonzero(cut)
    runs = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 4).astype(np.int32).tobytes()), pa.py_buffer(ids)])
    return runs, np.searchsorted(cuts, rows)
