"""Trades of a factory's pools on a feed made up for the test: late creations, forks of both kinds, restarts, misfits."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from chainframe.layouts.evm import V3_POOL_CREATED, V3_SWAP
from chainframe.session import fresh_dir
from chainframe.streaming import jobs, trades
from tests.test_ledger_cases import LOGS, A, B, C, _topic
from tests.test_stream_totals import land, roll_back

FACTORY, OTHER = "0x" + "Fa" * 20, "0x" + "0b" * 20
POOL, LATE, FOREIGN = ("0x" + c * 40 for c in "def")


def word(n):
    return format(n % 2**256, "064x")


def log(seq, block, index, address, topics, words, stream="s", version=""):
    return (stream, seq, block, f"h{block}{version}", None, f"tx{block}", None, index, address, topics[0], topics, "0x" + "".join(words), 0)


def creation(seq, block, index, pool, factory=FACTORY, tokens=(A, B), fee=500, **more):
    topics = [V3_POOL_CREATED.topic0, *map(_topic, tokens), "0x" + word(fee)]
    return log(seq, block, index, factory, topics, [word(10), _topic(pool)[2:]], **more)


def swap(seq, block, index, pool, amount, **more):
    return log(seq, block, index, pool.upper().replace("X", "x"), [V3_SWAP.topic0.upper().replace("X", "x"), _topic(A), _topic(C)], map(word, (amount, -amount, 1 << 96, 7, -3)), **more)


def rows(spark, *logs):
    return spark.createDataFrame(logs, LOGS)


def amounts(df):
    return sorted((r.block_number, r.log_index, r.pool, r.token0, r.fee, r.amount0) for r in df.collect())


def test_late_creations_admit_swaps_and_forks_undo_both(spark):
    feed, out = fresh_dir(spark, "feed"), fresh_dir(spark, "trades")
    early = [creation(1, 10, 5, POOL), swap(1, 10, 4, POOL, 1), swap(1, 10, 6, POOL, 2), swap(2, 12, 0, LATE, 3), creation(2, 11, 0, FOREIGN, OTHER), swap(2, 12, 1, FOREIGN, 4)]
    broken = [log(2, 12, 2, POOL, [V3_SWAP.topic0, _topic(A)], [word(1)]), log(2, 12, 3, FACTORY, creation(2, 12, 3, POOL)[10], [word(1)])]
    land(spark, feed, rows(spark, *early, *broken))

    def run():
        return amounts(trades.stream_pool_trades(spark, feed, out, FACTORY))

    first = (10, 6, POOL, A, 500, "2")
    assert run() == [first]
    t = jobs.Tables(out)
    assert sorted((r.event, r.log_index, r.reason) for r in spark.read.parquet(t.quarantine).collect()) == [("PoolCreated", 3, "data_length"), ("Swap", 2, "topic_count")]
    # Another stream brings the missing creation, and a copy of a swap.
    land(spark, feed, rows(spark, creation(1, 11, 9, LATE, stream="t"), swap(2, 12, 0, LATE, 3, stream="t")))
    assert run() == [first, (12, 0, LATE, A, 500, "3")] == run()
    # A fork replaces the creation: with other tokens, after the swap of block 12.
    roll_back(spark, feed, "t", 3, 10)
    land(spark, feed, rows(spark, creation(4, 13, 0, LATE, tokens=(B, C), fee=100, stream="t", version="b"), swap(4, 14, 0, LATE, 5, stream="t")))
    assert run() == [first, (14, 0, LATE, B, 100, "5")]
    roll_back(spark, feed, "s", 3, 9)
    assert run() == [(14, 0, LATE, B, 100, "5")]
    assert spark.read.parquet(t.progress).count() == len(set(r.batch_id for r in spark.read.parquet(t.progress).collect())) > 3
    with pytest.raises(ValueError, match=FACTORY.lower()):
        trades.stream_pool_trades(spark, feed, out, OTHER)


def test_a_stop_before_the_progress_row_loses_and_repeats_nothing(spark, monkeypatch):
    feed, out = fresh_dir(spark, "feed"), fresh_dir(spark, "trades")
    land(spark, feed, rows(spark, creation(1, 10, 0, POOL), swap(1, 10, 1, POOL, 1)), rows(spark, swap(2, 11, 0, POOL, 2)))
    write, calls = jobs._write_progress, count()

    def stops(*args):
        if next(calls) == 1:
            raise RuntimeError("stopped for the test")
        write(*args)

    monkeypatch.setattr(jobs, "_write_progress", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        trades.stream_pool_trades(spark, feed, out)
    t = jobs.Tables(out)
    assert spark.read.parquet(t.swaps).count() == 2 and trades.read_trades(spark, feed, t).count() == 1
    assert [r[-1] for r in amounts(trades.stream_pool_trades(spark, feed, out))] == ["1", "2"]


def test_the_default_factory_has_the_most_surviving_creations(spark):
    copies = [creation(n, 10, 0, POOL, OTHER, stream=f"s{n}") for n in range(5)]
    voided = [creation(1, 20, n, POOL, B) for n in range(5)]
    kept = [creation(2, 5, n, POOL) for n in range(2)]
    forks = spark.createDataFrame([("s", 3, 10)], "stream_id string, seq long, safe_block long")
    assert trades.busiest_factory(rows(spark, *copies, *voided, *kept), forks) == FACTORY.lower()
    tie = rows(spark, kept[0], copies[0])
    assert trades.busiest_factory(tie, forks) == OTHER
    assert trades.busiest_factory(tie.where(F.lit(False)), forks) == trades.V3_FACTORY_ETHEREUM
