"""Token ids of documents as ORC files: integer run lengths, row indexes, and Bloom filters on ids.

Files hold the documents in ascending ``doc_id`` order.  ``row`` grows in that order; its upper bits
number the file.  ORC stripes can be read in parallel, and a lookup by ``doc_id`` skips stripes and
row groups by their statistics and Bloom filters.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainframe.llm.common import slices, texts
from chainframe.llm.parts import TextEncoder


def _word_encoder(tokenizer: Tokenizer) -> Callable[[Iterable[str]], Iterator[tuple[str, bytes]]]:
    """Encodes words with the tokenizer's model, which spells a byte as one visible character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}
    model, space = tokenizer.model, letters[ord(" ")]

    def encode(words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        for w in words:
            visible = w.isascii() and w.isprintable()
            spelled = w.replace(" ", chr(space)) if visible else w.encode().decode("latin-1").translate(letters)
            ids = [t.id for t in model.tokenize(spelled)]
            yield w, struct.pack(f"<{len(ids)}i", *ids)

    return encode


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Writes ``row``, ``doc_id``, ``n_tokens``, ``ids`` of each whole text to ORC files in ``path``.

    Ids are those of a byte-level BPE tokenizer without special tokens, then ``end_id``.  Null and empty
    texts have ``end_id`` alone; repeated rows are all written; null ids of documents come first.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch], model: Broadcast = model) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(_word_encoder(Tokenizer.from_str(model.value)))
        for batch in slices(batches, "text"):
            ids = encode(batch.column("text"))
            ends = np.asarray(ids.offsets)[1:]
            values = np.insert(np.asarray(ids.values), ends, end_id)
            offsets = np.append(0, ends + np.arange(1, len(ids) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, f"doc_id {kind}, ids array<int>")
    (
        coded.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``row`` and ``start``, the number of ids in all documents before it, from token files."""
    files = spark.read.orc(path).select("row", "n_tokens", F.shiftright("row", 33).alias("file"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    firsts = files.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = files.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return rows.join(firsts, "file").select("row", (F.col("first") + F.col("inside")).alias("start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with their ``start``; filters on ``doc_id`` reach the ORC reader."""
    return spark.read.orc(path).join(document_starts(spark, path), "row")


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """``row``, ``doc_id``, ``n_tokens`` and the CRC-32 of the ids of each document in token files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            raw, cuts = np.ascontiguousarray(lists.flatten(), "<u4"), np.append(0, np.cumsum(lists.value_lengths()))
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "n_tokens")), pa.array(sums, pa.int64())], ["row", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.orc(path)
    kind = files.schema["doc_id"].dataType.simpleString()
    return files.select("row", "doc_id", "n_tokens", "ids").mapInArrow(run, f"row long, doc_id {kind}, n_tokens long, ids_crc32 long")
