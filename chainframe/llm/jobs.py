"""Ready jobs over the tables of one folder: each reads whole tables and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.llm import bpe, exact_dedup, filter_audit, licenses, line_dedup, line_labels, mixing, quality, secret_scan, simhash, token_files, warc
from chainframe.session import fresh_dir

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """A fifth of all documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def encode_documents(spark: SparkSession, tables: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the bytes they decode to."""
    rank_file = rank_file or _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = bpe.encode(_table(spark, tables, "documents"), rank_file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    coded = coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return bpe.decode(coded, rank_file).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def write_token_ids(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the documents' token ids to ORC files; place, length and checksum of each, read from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), tokenizer_file or _tokenizer("byte_bpe_50k.json"), path)
    sums = token_files.checksums(spark, path).join(token_files.document_starts(spark, path), "row")
    return sums.select("doc_id", "start", "n_tokens", "ids_crc32")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases in each document, where they stand, and the labels of similar notices."""
    found = licenses.find_licenses(_table(spark, tables, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: how many by rule, the digest of those, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.array_compact(F.transform("spans", lambda s: F.when(s["kind"] == kind, 1)))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    by_rule = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of each document, learned from the labels of those that aren't held out."""
    docs = _table(spark, tables, "documents")
    model = quality.train(docs, _table(spark, tables, "labels").where(~held_out()))
    scored = quality.score_texts(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents equal but for white space, and which one stays."""
    marked = exact_dedup.mark_copies(_table(spark, tables, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("normal").alias("text_sha256"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of each document, and the group it is in."""
    groups = simhash.near_groups(_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts behind the quality rules and which documents they keep."""
    docs = _table(spark, tables, "documents")
    field = line_labels.train(docs, _table(spark, tables, "labels").where(~held_out()))
    return line_labels.judge(docs, field).withColumnRenamed("failed", "base_failed")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without later copies of repeated passages, and the places of the dropped lines."""
    return line_dedup.drop_repeated_lines(_table(spark, tables, "documents")).select("doc_id", "text", "dropped_lines")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sizes = mixing.mix_sizes(_table(spark, tables, "documents"))
    return sizes.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the pages to WARC archives and reads each one's record back through their index."""
    folder, pages = fresh_dir(spark, "archives"), _table(spark, tables, "pages")
    warc.write_archives(pages, folder)
    records = warc.read_records(spark, folder, pages, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """What each document filter removes from each source, in every order of the filters."""
    return filter_audit.audit(filter_audit.failures(_table(spark, tables, "documents"), _table(spark, tables, "labels")))
