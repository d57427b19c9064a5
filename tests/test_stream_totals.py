"""Totals over a stream: folded below finality, undone above it, on feeds made up for the test."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from chainframe.session import fresh_dir
from chainframe.streaming import hooks, jobs, totals
from tests.test_ledger_cases import NAMES, TOKEN, A, B, Z
from tests.test_stream_orders import delivery


def land(spark, path, *logs):
    for rows in logs:
        rows.coalesce(1).write.mode("append").parquet(f"{path}/logs")


def finalize(spark, path, stream, seq, block):
    spark.createDataFrame([(stream, seq, block, "0x")], "stream_id string, seq long, finalized_number long, finalized_hash string").write.mode("append").parquet(f"{path}/heads")


def roll_back(spark, path, stream, seq, block):
    spark.createDataFrame([(stream, seq, block)], "stream_id string, seq long, safe_block long").write.mode("append").parquet(f"{path}/rollbacks")


def state(spark, feed, t):
    return sorted((NAMES[r.address], r.finalized_balance, r.pending_change, r.pending_blocks) for r in totals.read_compact(spark, feed, t).collect())


def latest(spark, t):
    balances = {NAMES[r.address]: r.balance for r in totals.read_latest(spark, t, "balances").collect()}
    return {NAMES[r.address]: (balances[NAMES[r.address]], r.send_count, r.last_block) for r in totals.read_latest(spark, t, "send_counts").collect()}


@pytest.mark.parametrize("rewrite", [2, 8])
def test_final_legs_are_folded_and_others_can_be_undone(spark, monkeypatch, rewrite):
    monkeypatch.setattr(totals, "REWRITE", rewrite)
    feed, out = fresh_dir(spark, "feed"), fresh_dir(spark, "totals")
    land(spark, feed, delivery(spark, "s", 1, 100, (Z, A, 100)))
    t = totals.run_totals(spark, feed, out)  # neither a fork nor a finalized block so far
    assert state(spark, feed, t) == [("A", "0", "100", 1)]
    finalize(spark, feed, "s", 2, 101)
    land(spark, feed, delivery(spark, "s", 2, 101, (A, B, 10)), delivery(spark, "s", 3, 102, (A, B, 20)), delivery(spark, "s", 4, 103, (B, A, 1)))
    totals.run_totals(spark, feed, out)
    assert state(spark, feed, t) == [("A", "90", "-19", 2), ("B", "10", "19", 2)]
    assert latest(spark, t) == {"A": ("71", 2, 102), "B": ("29", 1, 103)}
    roll_back(spark, feed, "s", 5, 101)
    land(spark, feed, delivery(spark, "t", 1, 101, (A, B, 10)).withColumn("block_hash", F.lit("other")))
    totals.run_totals(spark, feed, out)
    assert state(spark, feed, t) == [("A", "90", "-10", 1), ("B", "10", "10", 1)]
    assert latest(spark, t) == {"A": ("80", 2, 101), "B": ("20", 0, None)}
    # A copy of a folded block that comes late changes nothing, and everything can become final.
    finalize(spark, feed, "s", 6, 200)
    finalize(spark, feed, "t", 2, 200)
    land(spark, feed, delivery(spark, "t", 3, 100, (Z, A, 100)), delivery(spark, "s", 7, 150, (A, Z, 80)))
    totals.run_totals(spark, feed, out)
    assert state(spark, feed, t) == [("A", "0", "0", 0), ("B", "20", "0", 0)]
    roll_back(spark, feed, "s", 9, 99)
    with pytest.raises(Exception, match="below the finalized block"):
        totals.run_totals(spark, feed, out)


def test_stored_changes_are_dropped_once_final(spark, monkeypatch):
    monkeypatch.setattr(totals, "REWRITE", 2)
    feed, out = fresh_dir(spark, "feed"), fresh_dir(spark, "totals")
    finalize(spark, feed, "s", 1, 1000)
    for n in range(5):
        land(spark, feed, delivery(spark, "s", n + 1, 100 + n, (Z, A, 1)))
    t = totals.run_totals(spark, feed, out)
    assert not totals.FD.read_table_or_empty(spark, t.pending, jobs.LEG_SCHEMA).count()
    assert [(r.d0, r.batch_id) for r in spark.read.parquet(t.final).orderBy("batch_id").collect()] == [(1, 0), (1, 1), (3, 2), (1, 3), (5, 4)]


def test_every_job_starts_before_the_first_fork_and_takes_it_in(spark):
    feed = fresh_dir(spark, "feed")
    land(spark, feed, delivery(spark, "s", 1, 100, (Z, A, 100)).union(delivery(spark, "s", 2, 101, (A, B, 10))))
    run = {
        "transfers": lambda out: jobs.stream_transfers(spark, feed, out).count(),
        "blocks": lambda out: jobs.stream_blocks(spark, feed, out, start=0).count(),
        "history": lambda out: jobs.read_history(spark, jobs.run_ledger(spark, feed, out)).count(),
        "volume": lambda out: [r.rolling_volume for r in jobs.stream_rolling_volume(spark, feed, out).collect()],
        "fold": lambda out: [r.n_transfers for r in hooks.token_activity_fold(spark, feed, out).collect()],
        "sink": lambda out: hooks.transfers_with_fork_markers(spark, feed, out).count(),
        "balances": lambda out: totals.read_latest(spark, totals.run_totals(spark, feed, out), "balances").count(),
    }
    outs = {name: fresh_dir(spark, name) for name in run}

    def results():
        with ThreadPoolExecutor(len(run)) as pool:
            return dict(zip(run, pool.map(lambda name: run[name](outs[name]), run)))

    assert results() == {"transfers": 2, "blocks": 2, "history": 3, "volume": ["110"], "fold": [2], "sink": 2, "balances": 2}
    roll_back(spark, feed, "s", 3, 100)
    assert results() == {"transfers": 1, "blocks": 2, "history": 1, "volume": ["100"], "fold": [1], "sink": 1, "balances": 1}


def test_a_held_frame_keeps_its_rows_while_its_table_grows(spark):
    table = fresh_dir(spark, "table")
    totals.FD.write_batch(spark.range(3), table, 0)
    held = spark.read.parquet(table).persist()
    assert held.count() == 3
    totals.FD.write_batch(spark.range(2), table, 1)
    assert held.count() == 3
    spark.catalog.refreshByPath(table)
    assert held.count() == 5
    totals.FD.write_batch(spark.range(1), table, 1)  # a batch that comes again replaces its rows
    held.unpersist()
    assert spark.read.parquet(table).count() == 4


def test_rows_read_back_hold_only_their_table(spark):
    table = fresh_dir(spark, "table")
    made = spark.range(6).groupBy((F.col("id") % 3).alias("third")).count()
    back = totals.FD.write_and_read(made, table, 2)
    assert sorted(map(tuple, back.collect())) == [(0, 2), (1, 2), (2, 2)]
    assert back.columns == made.columns and all("/batch_id=2/" in f for f in back.inputFiles())
    assert not totals.FD.write_and_read(made.limit(0), table, 2).count()  # a batch that comes again replaces its rows


def test_a_transfer_is_stored_once_for_both_sides(spark):
    feed, out = fresh_dir(spark, "feed"), fresh_dir(spark, "totals")
    land(spark, feed, delivery(spark, "s", 1, 100, (Z, A, 9), (A, B, 4), (Z, Z, 1)))
    t = totals.run_totals(spark, feed, out)
    assert spark.read.parquet(t.pending).count() == 2  # one between zero addresses changes no balance
    assert latest(spark, t) == {"A": ("5", 1, 100), "B": ("4", 0, None)}
