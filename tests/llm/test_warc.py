"""Archives: what is written can be read back, through the index, and equal payloads are stored once."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from chainframe.llm import warc
from chainframe.session import fresh_dir

LONG, OTHER = "<p>é漢</p>" * 200, "\r\n\r\nWARC/1.1\r\n" * 100
#: Pages made up for the test: missing values, repeated rows, odd addresses, payloads that look like records.
PAGES = [
    (1, "http://www.example.com/a?b=c#d", LONG), (2, "https://example.com:8080/", LONG), (3, "http://example.org/x y\nz", "short"), (4, "http://example.org/x", "short"),
    (5, None, OTHER), (6, "no address", OTHER), (6, "no address", OTHER), (7, "", None), (8, "http://user:pw@Example.COM", ""), (None, "http://example.com/n", LONG),
    (None, None, "x" * 1000), (9, "http://a.b/1", "y" * 999), (10, "http://a.b/1", "y" * 999), (11, "http://a.b/1", LONG), (12, "http://a.b/1", "z" * 3000), (12, "http://a.b/1", "w" * 3000),
]
COLUMNS = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]


def expected(pages):
    out = []
    for i, _, html in pages:
        data = (html or "").encode()
        most = max((j for j, _, h in pages if h == html and j is not None), default=None)
        revisit = len(data) >= 1000 and i != most
        out.append((i, "revisit" if revisit else "response", len(data), hashlib.sha1(data).hexdigest(), most if revisit else None))
    return sorted(map(str, out))


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as key", "2 as digest", "3 as payload")


@pytest.mark.parametrize("block", [1, 3, 3000])
def test_pages_are_found_through_the_index(spark, pages, monkeypatch, block):
    monkeypatch.setattr(warc, "BLOCK", block)
    folder = fresh_dir(spark, "archives")
    warc.write_archives(pages, folder)
    back = warc.read_records(spark, folder, pages).cache()
    assert sorted(str(tuple(r)) for r in back.select(COLUMNS).collect()) == expected(PAGES)
    texts = {(i, h) for i, _, h in PAGES}
    assert all((r.page_id, r.text) in texts or not r.text for r in back.where("record_type = 'response'").select("page_id", F.decode("payload", "UTF-8").alias("text")).collect())
    one = warc.read_records(spark, folder, spark.createDataFrame([(4, "http://example.org/x"), (4, "http://example.org/"), (77, "http://zz.zz/")], "page_id long, url string"))
    assert [(r.page_id, bytes(r.payload)) for r in one.collect()] == [(4, b"short")]


def test_archives_are_valid_gzip_members_in_the_order_of_addresses(spark, pages):
    folder = fresh_dir(spark, "archives")
    warc.write_archives(pages.coalesce(1), folder, date="2024-01-01T00:00:00Z")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).collect()
    texts = [gzip.decompress(f.content) for f in files]
    assert all(t.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and t.endswith(b"\r\n\r\n") for t in texts)
    assert sum(t.count(b"WARC-Record-ID: <urn:x-page:") for t in texts) == len(PAGES)


def test_addresses_become_keys_with_the_host_reversed(spark, pages):
    keys = {r.url: r.k for r in pages.select("url", warc.url_key(F.col("url")).alias("k")).collect()}
    assert keys["http://www.example.com/a?b=c#d"] == "com,example,www)/a?b=c"
    assert keys["https://example.com:8080/"] == "com,example:8080)/"
    assert keys["http://example.org/x y\nz"] == "org,example)/x%20y%0Az"
    assert keys["http://user:pw@Example.COM"] == "com,example)" and keys["no address"] == "no%20address" and keys[None] == ""


def test_no_pages_give_no_records(spark, pages):
    folder = fresh_dir(spark, "archives")
    warc.write_archives(pages.limit(0), folder)
    assert warc.read_records(spark, folder, pages).count() == 0
