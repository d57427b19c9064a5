"""A feed whose newest delivery is a rollback; that rollback is made up for the test."""

from pyspark.sql import functions as F

from chainframe.session import fresh_dir
from chainframe.sources.tables import SCHEMAS
from chainframe.streaming import jobs


def test_rows_above_a_closing_rollback_are_void(spark, sf0001):
    feed = fresh_dir(spark, "closing-rollback-feed")
    logs = spark.read.schema(SCHEMAS["evm_logs"]).parquet(f"{sf0001}/evm_logs.parquet")
    logs.coalesce(1).write.parquet(f"{feed}/logs")
    last, safe = logs.agg(F.max("seq"), F.expr("cast(percentile(block_number, 0.5) as long)")).first()
    closing = logs.select("stream_id", F.lit(last + 1).alias("seq"), F.lit(safe).alias("safe_block")).distinct()
    spark.read.schema(SCHEMAS["rollbacks"]).parquet(f"{sf0001}/rollbacks.parquet").unionByName(closing).write.parquet(f"{feed}/rollbacks")
    kept = jobs.stream_transfers(spark, feed, fresh_dir(spark, "closing-rollback-out"))
    assert 0 < kept.count() == kept.where(F.col("block_number") <= safe).count()
