"""Fork, finality and rollback rules on small made-up chains."""

from pyspark.sql import functions as F

from chainframe.operators import forks as K
from chainframe.plans.forks import reconcile

HEADERS = "stream_id string, seq bigint, block_number bigint, block_hash string, parent_hash string"
REPORTS = "stream_id string, seq bigint, finalized_number bigint, finalized_hash string"
ROLLBACKS = "stream_id string, seq bigint, safe_block bigint"


def _local(spark):
    # made-up chain 10a 11b 12c on stream s
    return spark.createDataFrame(
        [("s", 1, 10, "a", "z"), ("s", 2, 11, "b", "a"), ("s", 3, 12, "c", "b")], HEADERS
    )


def _resolve(spark, sample, finalized):
    forks = spark.createDataFrame([(1, "s", 100)], "fork_id bigint, stream_id string, seq bigint")
    samples = spark.createDataFrame([(1, n, h) for n, h in sample], "fork_id bigint, block_number bigint, block_hash string")
    reps = spark.createDataFrame([("s", 4, finalized, "a" if finalized else None)], REPORTS)
    rbs = spark.createDataFrame([], ROLLBACKS)
    r = K.resolve_forks(forks, samples, _local(spark), reps, rbs, width=2).collect()[0]
    return r.outcome, r.cursor_number


def test_resolve_forks_cases(spark):
    assert _resolve(spark, [(10, "a"), (11, "b"), (12, "x")], 10) == ("ancestor", 11)
    assert _resolve(spark, [(10, "A"), (11, "x"), (12, "c")], 10) == ("ancestor", 10)
    assert _resolve(spark, [(7, "p"), (8, "q")], 10) == ("finalized", 10)
    assert _resolve(spark, [], 10) == ("finalized", 10)
    assert _resolve(spark, [(11, "x"), (12, "y")], 10) == ("unrecoverable", None)
    assert _resolve(spark, [(7, "p"), (8, "q")], None) == ("unrecoverable", None)


def test_ancestor_ignores_voided_local_blocks(spark):
    # block 12 was delivered as c, then rolled back to 11 before the fork
    heads = _local(spark).unionByName(spark.createDataFrame([("s", 5, 12, "d", "b")], HEADERS))
    rbs = spark.createDataFrame([("s", 4, 11)], ROLLBACKS)
    forks = spark.createDataFrame([(1, "s", 100)], "fork_id bigint, stream_id string, seq bigint")
    samples = spark.createDataFrame([(1, 12, "d")], "fork_id bigint, block_number bigint, block_hash string")
    r = K.common_ancestor(forks, samples, heads, rbs, width=2).collect()[0]
    assert (r.ancestor_number, r.ancestor_hash) == (12, "d")


def test_finalized_watermark_running_max(spark):
    rows = [("s", 1, 10, "h10"), ("s", 2, 12, "h12"), ("s", 3, 11, "h11"), ("s", 4, None, None),
            ("s", 5, 13, "h13"), ("s", 6, 13, "other")]
    df = spark.createDataFrame(rows, REPORTS)
    got = [(r.watermark_number, r.watermark_hash) for r in K.finalized_watermark(df, width=2).orderBy("seq").collect()]
    assert got == [(10, "h10"), (12, "h12"), (12, "h12"), (12, "h12"), (13, "h13"), (13, "h13")]


def test_unfinalized_tail_keeps_newest_thousand(spark):
    heads = spark.createDataFrame(
        [("a", i, 1000 + i, f"h{i}", "p") for i in range(1, 601)]
        + [("b", i, 5000 + i, f"g{i}", "p") for i in range(1, 1201)], HEADERS
    )
    reps = spark.createDataFrame([("a", 1, 1001, "h1")], REPORTS)
    rbs = spark.createDataFrame([], ROLLBACKS)
    got = {r.stream_id: r.n for r in K.unfinalized_tail(heads, reps, rbs).groupBy("stream_id").agg(F.count("*").alias("n")).collect()}
    assert got == {"a": 600, "b": 1000}
    top = K.unfinalized_tail(heads, reps, rbs).where("stream_id = 'b'").agg(F.min("block_number")).first()[0]
    assert top == 5201


def test_rollback_pairs_and_reports(spark):
    # deliveries: 10,11,12 then rollback to 10 at seq 4, then 11',12' ; then a second rollback to 11 at seq 7
    heads = spark.createDataFrame(
        [("s", 1, 10, "a", "z"), ("s", 2, 11, "b", "a"), ("s", 3, 12, "c", "b"),
         ("s", 5, 11, "b2", "a"), ("s", 6, 12, "c2", "b2"), ("s", 8, 12, "c3", "b2")], HEADERS
    )
    rbs = spark.createDataFrame([("s", 4, 10), ("s", 7, 11)], ROLLBACKS)
    logs = heads.select("stream_id", "seq", "block_number", "block_hash", F.explode(F.array(F.lit(0), F.lit(1))).alias("log_index"))
    rep = {r.seq: (r.depth, r.orphaned_logs, r.first_block, r.last_block) for r in K.reorg_report(heads, logs, rbs, width=2).collect()}
    assert rep == {4: (2, 4, 11, 12), 7: (1, 2, 12, 12)}
    rr, surviving = K.rollback_rows(logs, rbs, width=2)
    got = {r.seq: (r.removed, r.remaining) for r in rr.collect()}
    # rollback 4 voids 11b and 12c (4 rows); rollback 7 voids 12c and 12c2 (4 rows); 10a, 11b2, 12c3 survive
    assert got == {4: (4, 6), 7: (4, 6)}
    assert sorted((r.block_number, r.block_hash) for r in surviving.select("block_number", "block_hash").distinct().collect()) == [
        (10, "a"), (11, "b2"), (12, "c3")
    ]


def test_canonical_blocks_links(spark):
    heads = spark.createDataFrame(
        [("s", 1, 10, "a", "z"), ("s", 2, 11, "b", "a"), ("s", 3, 12, "c", "B"), ("s", 5, 14, "e", "x")], HEADERS
    )
    rbs = spark.createDataFrame([], ROLLBACKS)
    got = {r.block_number: r.parent_ok for r in K.canonical_blocks(heads, rbs, width=2).collect()}
    assert got == {10: None, 11: True, 12: True, 14: False}


def test_reconcile_decisions(spark):
    pairs = spark.createDataFrame([(5, 5), (None, None), (7, 5), (7, None), (3, 5), (None, 5)], "state_block bigint, sink_block bigint")
    got = {(r.state_block, r.sink_block): (r.action, r.rollback_to) for r in reconcile(pairs).collect()}
    assert got == {
        (5, 5): ("resume", None), (None, None): ("resume", None), (7, 5): ("rollback", 5),
        (7, None): ("rollback", None), (3, 5): ("fail", None), (None, 5): ("fail", None),
    }
    strict = {(r.state_block, r.sink_block): r.action for r in reconcile(pairs, strict=True).collect()}
    assert strict[(7, 5)] == "fail"


def test_delivery_gaps_counts_missing_numbers(spark):
    # made-up deliveries: stream s skips seq 3, stream t starts at 2, stream u is whole
    heads = spark.createDataFrame(
        [("s", 1, 10, "a", "z"), ("s", 2, 11, "b", "a"), ("s", 4, 12, "c", "b"),
         ("t", 2, 10, "a", "z"), ("u", 1, 10, "a", "z"), ("u", 1, 10, "a", "z")], HEADERS
    )
    rbs = spark.createDataFrame([("s", 5, 10), ("u", 2, 9)], ROLLBACKS)
    got = {r.stream_id: (r.first_seq, r.last_seq, r.n_seq, r.missing) for r in K.seq_gaps(heads, rbs).collect()}
    assert got == {"s": (1, 5, 4, 1), "t": (2, 2, 1, 0)}
