"""Stream jobs on a small feed made up for the test.

Two streams deliver alternately, a delivery comes again in a later file, one token occurs only in a
block that is rolled back, and that rollback is the last thing to land, after the jobs have run once.
"""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.session import fresh_dir
from chainframe.streaming import hooks, jobs, totals
from tests.test_ledger_cases import NAMES, TOKEN, A, B, C, Z, logs_of

OTHER = "0x" + "88" * 20


def delivery(spark, stream, seq, block, *transfers, token=TOKEN):
    rows = [(block, i, i, *t) for i, t in enumerate(transfers)]
    return logs_of(spark, rows, seq_of=lambda b: seq, token=token).withColumn("stream_id", F.lit(stream))


@pytest.fixture
def feed(spark):
    path = fresh_dir(spark, "feed")
    first = delivery(spark, "s", 1, 100, (Z, A, 100))
    voided = delivery(spark, "s", 3, 104, (A, B, 20)).union(delivery(spark, "s", 3, 104, (Z, C, 5), token=OTHER).withColumn("log_index", F.lit(7)))
    for logs in (first, delivery(spark, "s", 2, 102, (A, B, 10)).union(voided), delivery(spark, "t", 1, 101, (Z, A, 5)).union(first)):
        logs.coalesce(1).write.mode("append").parquet(f"{path}/logs")
    spark.createDataFrame([("t", 9, 500)], "stream_id string, seq long, safe_block long").write.parquet(f"{path}/rollbacks")
    return path


def roll_back(spark, path):
    spark.createDataFrame([("s", 4, 102)], "stream_id string, seq long, safe_block long").write.mode("append").parquet(f"{path}/rollbacks")


def test_balances_follow_the_chain_not_the_order_of_arrival(spark, feed):
    out = fresh_dir(spark, "ledger")

    def history():
        rows = jobs.read_history(spark, jobs.run_ledger(spark, feed, out)).where(F.col("token_address") == TOKEN)
        return sorted((r.block_number, r.leg, NAMES[r.address], r.new_balance) for r in rows.collect())

    kept = [(100, 1, "A", "100"), (101, 1, "A", "105"), (102, 0, "A", "95"), (102, 1, "B", "10")]
    assert history() == [*kept, (104, 0, "A", "75"), (104, 1, "B", "30")]
    roll_back(spark, feed)
    assert history() == kept
    totals = jobs.read_totals(spark, jobs.Tables(out)).collect()
    assert sorted((r.token_address, NAMES[r.address], r.balance, r.send_count) for r in totals) == [(TOKEN, "A", "95", 1), (TOKEN, "B", "10", 0)]
    written = spark.read.parquet(f"{out}/totals")
    last = written.agg(F.max("batch_id")).first()[0]
    assert {NAMES[r.address] for r in written.where(F.col("batch_id") == last).collect()} == {"A", "B", "C"}  # the keys of the voided block


def test_a_block_delivered_again_outlives_the_rollback_of_its_first_delivery(spark):
    path, out = fresh_dir(spark, "feed"), fresh_dir(spark, "totals")
    rows = [delivery(spark, "s", 1, 100, (Z, A, 100)), delivery(spark, "s", 2, 104, (A, B, 20)), delivery(spark, "s", 5, 104, (A, B, 20))]
    rows[0].union(rows[1]).union(rows[2]).coalesce(1).write.parquet(f"{path}/logs")
    totals.run_totals(spark, path, out)
    roll_back(spark, path)  # delivery 4 voids the first of both
    balances = totals.read_latest(spark, totals.run_totals(spark, path, out), "balances").collect()
    assert sorted((NAMES[r.address], r.balance) for r in balances) == [("A", "80"), ("B", "20")]


def test_volumes_count_each_surviving_transfer_once(spark, feed):
    out = fresh_dir(spark, "volume")

    def volumes():
        rows = jobs.stream_rolling_volume(spark, feed, out, lookback=50, batch_blocks=2).collect()
        return sorted((r.token_address, r.batch_id, r.block_number, r.rolling_volume) for r in rows)

    kept = [(TOKEN, 50, 101, "105"), (TOKEN, 51, 102, "115")]
    assert volumes() == [*kept, (TOKEN, 52, 104, "135"), (OTHER, 52, 104, "5")]
    roll_back(spark, feed)
    assert volumes() == [*kept, (TOKEN, 52, 104, "115")]


def test_stored_volumes_grow_with_the_transfers(spark):
    path, out = fresh_dir(spark, "feed"), fresh_dir(spark, "volume")
    first = delivery(spark, "s", 1, 100, (Z, A, 5)).union(delivery(spark, "s", 1, 100, (Z, A, 7), token=OTHER).withColumn("log_index", F.lit(7)))
    first.coalesce(1).write.parquet(f"{path}/logs")
    busy = [delivery(spark, "s", n, 100 + 3 * n, (Z, A, 1)) for n in range(2, 22)]
    reduce(DataFrame.union, busy).coalesce(1).write.mode("append").parquet(f"{path}/logs")
    rows = jobs.stream_rolling_volume(spark, path, out, lookback=12, batch_blocks=2).collect()
    found = {(r.token_address, r.block_number): r.rolling_volume for r in rows}
    heads = [100, *range(106, 164, 3)]
    assert len(rows) == len(found) == 2 * len(heads)  # both tokens, also where one has no transfer
    assert all(found[OTHER, b] == ("7" if b < 112 else "0") for b in heads)
    assert [found[TOKEN, b] for b in heads[:6]] == ["5", "6", "7", "3", "4", "4"]
    # The quiet token is written once and when its transfer leaves the window, not for each block batch.
    assert spark.read.parquet(f"{out}/volume").where(F.col("token_address") == OTHER).count() == 2


def test_folded_state_survives_late_rows_and_forks(spark, feed):
    out = fresh_dir(spark, "fold")

    def state():
        return sorted((r.token_address, r.n_transfers, r.volume, r.last_block) for r in hooks.token_activity_fold(spark, feed, out).collect())

    assert state() == [(TOKEN, 4, "135", 104), (OTHER, 1, "5", 104)]
    roll_back(spark, feed)
    assert state() == [(TOKEN, 3, "115", 102)]


def test_user_code_gets_a_closing_rollback(spark, feed):
    out = fresh_dir(spark, "sink")
    assert hooks.transfers_with_fork_markers(spark, feed, out).count() == 5
    roll_back(spark, feed)
    assert hooks.transfers_with_fork_markers(spark, feed, out).count() == 3


def test_what_the_first_fork_undoes(spark):
    path, out = fresh_dir(spark, "feed"), fresh_dir(spark, "transfers")
    kept, voided = delivery(spark, "s", 1, 100, (Z, A, 100)), delivery(spark, "s", 2, 104, (A, B, 20), (A, B, 1))
    kept.union(voided).coalesce(1).write.parquet(f"{path}/logs")
    assert jobs.last_batch(spark, out) is None
    jobs.stream_transfers(spark, path, out)
    before = jobs.last_batch(spark, out)
    roll_back(spark, path)
    # One undone transfer comes again in another stream, and a token appears.
    again = voided.where("log_index = 1").withColumn("stream_id", F.lit("t"))
    again.union(delivery(spark, "t", 3, 105, (Z, C, 7), token=OTHER)).coalesce(1).write.mode("append").parquet(f"{path}/logs")
    jobs.stream_transfers(spark, path, out)
    assert {r[0]: tuple(r[1:]) for r in jobs.fork_effect(spark, path, out, before).collect()} == {TOKEN: (3, "121", 1, 2, "101"), OTHER: (0, "0", 0, 1, "7")}
