"""Web pages in WARC archives with a two-level index: sorted capture lines in compressed blocks, and a directory of the blocks.

Pages are dealt out by ranges of their key (host reversed, then path), so each task writes one archive
and, in the same order, its part of the index.  A lookup finds the block in the sparse directory and the capture in the
block by binary search, then reads just the bytes of the record.  A page whose payload another page has is
a revisit record without payload.

Archives and index blocks are written through ``pyarrow.fs``, so the folder may be on any store that it reaches.  Files of
a task that was lost stay behind unused: only files that the directory names are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.llm.common import slices, written

#: Captures in an index block.
BLOCK = 3000
#: Payloads of fewer bytes are stored again each time.
LEAST_SHARED = 1000
#: Most bytes of neighbouring records that are read at once.
READ = 4 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:x-page:"
DIRECTORY = "first_key string, first_id long, last_key string, file string, offset long, length long"


class Capture(NamedTuple):
    """A line of the index: where the record of a page lies.  Pages without an id have -1 and come first."""

    key: str
    page_id: int
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query#part``; other texts stay as they are, null is empty."""
    url = F.coalesce(url, F.lit(""))
    for space, coded in ((" ", "%20"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")):
        url = F.replace(url, F.lit(space), F.lit(coded))
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(:[0-9]+)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.when(url.rlike(parts), F.concat(host, F.regexp_extract(url, parts, 2), F.lit(")"), F.regexp_extract(url, parts, 3))).otherwise(url)


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder)


def _record(kind: str, headers: Iterable[tuple[str, object]], block: bytes) -> bytes:
    lines = [("WARC-Type", kind), *headers, ("Content-Length", len(block))]
    head = "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(row: dict, refers_to: int | None, revisit: bool, date: str) -> bytes:
    payload = row["payload"]
    url = row["url"] and re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", row["url"])
    name = lambda page: f"<{_PAGE}{'' if page is None else page}>"
    headers = [
        ("WARC-Record-ID", name(row["page_id"])), ("WARC-Date", date), ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(row["digest"]).decode()),
        ("WARC-Profile", PROFILE if revisit else None), ("WARC-Refers-To", name(refers_to) if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record("revisit" if revisit else "response", headers, http if revisit else http + payload)


def _same_payloads(pages: DataFrame) -> DataFrame:
    """``key``, ``page_id``, ``digest`` of the pages whose payload a page with a larger id has, and that page in ``refers_to``."""
    long = pages.where(F.octet_length("payload") >= LEAST_SHARED).select("key", "page_id", "digest")
    kept = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = long.join(written(kept, "shared-payloads"), "digest").where("not page_id <=> refers_to")
    return revisits.select("key", "page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` (UTF-8; null: empty) as WARC records below ``folder``, with their index.

    Of pages with equal payloads of LEAST_SHARED bytes or more, that with the largest id keeps the payload, the others
    refer to it; pages without an id count as smallest.  Repeated rows each get a record of the same kind.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(url_key(F.col("url")).alias("key"), "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    # A page's revisit mark has the same key, so it is dealt to the page's task and sorted right before it.
    marks = _same_payloads(pages).withColumn("is_page", F.lit(False))
    place = ["key", "page_id", "digest"]
    dealt = pages.withColumn("is_page", F.lit(True)).unionByName(marks, allowMissingColumns=True).repartitionByRange(*place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name = uuid.uuid4().hex
        archive, index = f"{name}.warc.gz", f"{name}.index.gz"
        blocks, lines, mark = [], [], None
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{archive}", compression=None) as records, store.open_output_stream(f"{path}/{index}", compression=None) as captures:
            records.write(_record("warcinfo", [("WARC-Record-ID", f"<urn:uuid:{uuid.UUID(name)}>"), ("WARC-Date", date), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))

            def end_block() -> None:
                data = gzip.compress("".join("\t".join(map(str, c)) + "\n" for c in lines).encode(), 6, mtime=0)
                blocks.append((lines[0].key, lines[0].page_id, lines[-1].key, index, captures.tell(), len(data)))
                captures.write(data)
                lines.clear()

            for batch in slices(batches, "payload"):
                for row in batch.to_pylist():
                    spot = row["key"], row["page_id"], row["digest"]
                    if not row["is_page"]:
                        mark = spot, row["refers_to"]
                        continue
                    revisit = mark is not None and mark[0] == spot
                    data = _page_record(row, mark[1] if revisit else None, revisit, date)
                    lines.append(Capture(row["key"], -1 if row["page_id"] is None else row["page_id"], archive, records.tell(), len(data)))
                    records.write(data)
                    if len(lines) == BLOCK:
                        end_block()
            if lines:
                end_block()
        names = [c.split()[0] for c in DIRECTORY.split(", ")]
        kinds = [pa.int64() if c.endswith(" long") else pa.string() for c in DIRECTORY.split(", ")]
        columns = list(zip(*blocks)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    dealt.sortWithinPartitions(*place, "is_page").mapInArrow(run, DIRECTORY).write.parquet(f"{folder}/directory")


def _parse(data: bytes, payloads: bool) -> Iterator[tuple]:
    """Page id, kind, payload size, digest, page referred to and payload of each record in ``data``."""
    raw, at = gzip.decompress(data), 0
    while at < len(raw):
        end = raw.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in raw[at:end].decode().split("\r\n")[1:])
        start, at = end + 4, end + 8 + int(fields["Content-Length"])
        body = raw.index(b"\r\n\r\n", start) + 4
        payload, digest = raw[body : at - 4], base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        size = int(re.search(rb"Content-Length: (\d+)", raw[start:body])[1])
        kind = fields["WARC-Type"]
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page, other = (int(v) if (v := fields.get(f, "")[len(_PAGE) + 1 : -1]) else None for f in ("WARC-Record-ID", "WARC-Refers-To"))
        yield page, kind, size, digest.hex(), other, payload if payloads and kind == "response" else None


def _find(store: pa.fs.FileSystem, path: str, wanted: list[tuple[str, int]]) -> Iterator[Capture]:
    """The captures of sorted (key, page_id), by binary search in the directory and then in the block."""
    spans = pa.dataset.dataset(f"{path}/directory", format="parquet", filesystem=store)
    field = pa.dataset.field
    found = spans.to_table(filter=(field("first_key") <= wanted[-1][0]) & (field("last_key") >= wanted[0][0]))
    directory = sorted(found.to_pylist(), key=lambda b: (b["first_key"], b["first_id"]))
    firsts = [(b["first_key"], b["first_id"]) for b in directory]
    held, lines = None, []
    for want in wanted:
        # Captures of one page may go on in later blocks.
        for at in range(max(0, bisect_left(firsts, want) - 1), bisect_right(firsts, want)):
            if held != at:
                block, held = directory[at], at
                with store.open_input_file(f"{path}/{block['file']}") as f:
                    text = gzip.decompress(f.read_at(block["length"], block["offset"])).decode()
                lines = [Capture(k, int(i), file, int(o), int(n)) for k, i, file, o, n in (line.split("\t") for line in text.split("\n")[:-1])]
            for line in lines[bisect_left(lines, want) :]:
                if line[:2] != want:
                    break
                yield line


def _ranges(captures: Iterable[Capture]) -> Iterator[tuple[str, int, int]]:
    """File, offset and length to read; records that follow each other are read together."""
    file, start, end = None, 0, 0
    for c in captures:
        if c.file == file and c.offset == end and end - start < READ:
            end += c.length
            continue
        if file is not None:
            yield file, start, end - start
        file, start, end = c.file, c.offset, c.offset + c.length
    if file is not None:
        yield file, start, end - start


def read_records(spark: SparkSession, folder: str, wanted: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the pages in ``wanted`` (``page_id``, ``url``), each page looked up once; pages that aren't there have none.

    Returns ``page_id``, ``record_type`` (response or revisit), ``payload_bytes`` and ``payload_digest`` (SHA-1) of the
    full payload, ``refers_to`` (a revisit's response) and ``payload`` (null for revisits, or without ``payloads``).
    """
    keys = wanted.select(url_key(F.col("url")).alias("key"), F.coalesce("page_id", F.lit(-1)).alias("page_id")).distinct()
    schema = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            if not len(batch):
                continue
            captures = _find(store, path, list(zip(batch["key"].to_pylist(), batch["page_id"].to_pylist())))
            held, f = None, None
            for file, offset, length in _ranges(captures):
                if file != held:
                    if f:
                        f.close()
                    held, f = file, store.open_input_file(f"{path}/{file}")
                rows = zip(*_parse(f.read_at(length, offset), payloads))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], [c.split()[0] for c in schema.split(", ")])
            if f:
                f.close()

    # A given number of tasks isn't reduced because the keys are small; the records that a task reads are not.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(run, schema)
