"""Documents to training tokens: quality, repeated passages, near copies, source mix, token ids.

Each stage takes (spark, docs, sf_dir), the documents that the stage before it kept, and the folder of the
tables.  ``run`` writes every stage's result below ``spark.checkpoint.dir`` and goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.llm import bpe, line_dedup, mixing, quality, simhash
from chainframe.llm.common import written
from chainframe.llm.jobs import LEAST_QUALITY, held_out


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return quality.score(docs, quality.train(docs, labels)).where(F.col("score") >= LEAST_QUALITY).drop("score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    cleaned = line_dedup.drop_repeated_lines(docs).drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, of equal ids any one; rows without an id come last."""
    # Ids may be missing or repeated, so rows get a key of their own, written so that it stays the same.
    rows = written(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "key")
    copies = simhash.near_groups(rows.select(key.alias("doc_id"), "row.text")).where("doc_id.key <> component_id.key").select("doc_id.key")
    return rows.join(written(copies, "near-copies"), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix of sources, repeated where their source is."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
