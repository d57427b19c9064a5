"""What the text operators share: input columns, stable intermediate tables and bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.session import fresh_dir

#: A word: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder below ``spark.checkpoint.dir``, read back.

    Later steps start from the table: they repeat no work, and a lost executor costs none of it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents (null: empty), and the columns named in ``more``."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that ``column`` holds about ``size`` bytes in each, or one row."""
    for batch in batches:
        rows = max(1, int(len(batch) * size / max(batch.column(column).nbytes, 1)))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
