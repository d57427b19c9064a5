"""SimHash near-duplicates found with BK-trees.

Two fingerprints within three bits agree in at least one of their four 16-bit quarters, so the
fingerprints that share a quarter form a shard with a BK-tree of its own, and no shard needs another.
A tree's children are keyed by their Hamming distance to the parent; a search follows only edges
within the radius.  A shard larger than its bound is dealt out as several trees, and each of them
goes to the tasks that search it.  Fingerprints are made distinct first, and a task returns only
the links that hold its groups together, so copies never become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chainframe.llm.common import texts, written
from chainframe.llm.components import components

#: Fingerprints in one tree at most.
TREE = 20_000
_CHUNK = 1 << 16


def fingerprint(text: str, width: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.array([len(w) + 1 for w in words])
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[: max(1, len(words) - width + 1)].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        some = zip(starts[at : at + _CHUNK], ends[min(width, len(words)) - 1 + at :].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in some], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each whole text; null and empty texts have zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(t.as_py(), width) for t in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class BKTree:
    """A metric tree over integers with the Hamming distance; a node is [value, children by distance]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while (d := (value ^ node[0]).bit_count()) and (child := node[1].get(d)):
            node = child
        if d:
            node[1][d] = [value, {}]

    def within(self, value: int, radius: int) -> Iterator[int]:
        todo = [self.root] if self.root else []
        while todo:
            near, children = todo.pop()
            d = (value ^ near).bit_count()
            if d <= radius:
                yield near
            if children:
                todo += [c for e, c in children.items() if d - radius <= e <= d + radius]


def spanning_links(tree: list[int], probes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` between ``probes`` and ``tree``, only those that join two groups."""
    found, up = BKTree(), {}

    def top(x: int) -> int:
        while (y := up.get(x, x)) != x:
            up[x] = up.get(y, y)
            x = y
        return x

    for x in tree:
        found.add(x)
    links = []
    for x in probes:
        for y in found.within(x, radius):
            if (a := top(x)) != (b := top(y)):
                up[a] = b
                links.append((x, y))
    return links


def near_links(prints: DataFrame, radius: int = 3, most: int = TREE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    The radius may be 0 to 3.  Every pair within it is linked, directly or through others.
    """
    quarters = F.explode(F.expr("transform(sequence(0, 3), q -> q * 65536 + (shiftrightunsigned(fingerprint, 16 * q) & 65535))"))
    rows = prints.select("fingerprint").distinct().select("fingerprint", quarters.alias("shard"))
    sizes = rows.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1").select("shard", F.ceil(F.col("n") / most).cast("int").alias("trees"))
    # A row is in tree `mine` of its shard: it builds that tree and probes it and the later ones.
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    meets = F.explode(F.expr("transform(sequence(0, trees - 1), t -> struct(least(t, mine) as probe, greatest(t, mine) as tree))"))
    cells = rows.join(sizes, "shard").withColumn("mine", mine).select("shard", "fingerprint", "mine", meets.alias("cell"))
    sides = [F.collect_list(F.when(F.col(f"cell.{side}") == F.col("mine"), F.col("fingerprint"))).alias(side) for side in ("tree", "probe")]
    cells = cells.groupBy("shard", "cell").agg(*sides).select("tree", "probe")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = (1 << 64) - 1
        for batch in batches:
            links = []
            for tree, probe in zip(batch.column("tree"), batch.column("probe")):
                links += spanning_links([x & mask for x in tree.as_py()], [x & mask for x in probe.as_py()], radius)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return cells.mapInArrow(run, "a long, b long")


def near_groups(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints within ``radius`` bits.
    Texts without words share fingerprint zero.  Repeated rows stay repeated.
    """
    prints = written(fingerprints(docs, width), "fingerprints")
    roots = components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = written(firsts, "distinct-fingerprints")
    groups = written(firsts.groupBy("root").agg(F.min("first").alias("component_id")), "near-groups")
    ids = written(firsts.select("fingerprint", "root").join(groups, "root").drop("root"), "fingerprint-groups")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
