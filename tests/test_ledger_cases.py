"""The hand-worked ledger: one token, mints, burns, a self-transfer, a zero amount."""

from pyspark.sql import functions as F

from chainframe.operators import ledger as L
from chainframe.operators.transfers import TRANSFER_TOPIC, canonical_transfers
from chainframe.plans.forks import undo_above
from chainframe.plans.views import signed_balance_log
from chainframe.operators.sinks import collapse_signed_rows

LOGS = (
    "stream_id string, seq bigint, block_number bigint, block_hash string, block_time timestamp, "
    "transaction_hash string, transaction_index int, log_index int, address string, topic0 string, "
    "topics array<string>, data string, block_bucket bigint"
)
# made-up addresses for the test
Z, A, B, C = (("0x" + format(i, "040x")) for i in (0, 0xA, 0xB, 0xC))
TOKEN = "0x" + "77" * 20
NAMES = {A: "A", B: "B", C: "C"}

LEDGER = [  # block, tx, log, from, to, amount
    (100, 0, 0, Z, A, 100), (100, 1, 1, A, B, 30), (101, 0, 0, B, B, 5),
    (102, 0, 0, B, Z, 30), (103, 0, 0, C, A, 7), (103, 0, 1, A, B, 0),
]


def _topic(addr):
    return "0x" + "0" * 24 + addr[2:]


def logs_of(spark, rows, seq_of=lambda b: b - 99, hash_of=lambda b: f"h{b}", token=TOKEN.upper()):
    out = []
    for b, tx, li, f, t, amt in rows:
        out.append(("s", seq_of(b), b, hash_of(b), None, f"tx{b}{tx}", tx, li, token, TRANSFER_TOPIC.upper(),
                    [TRANSFER_TOPIC, _topic(f), _topic(t)], "0x" + format(amt, "064x"), b // 10000))
    return spark.createDataFrame(out, LOGS)


def _no_rollbacks(spark):
    return spark.createDataFrame([], "stream_id string, seq bigint, safe_block bigint")


def test_hand_worked_ledger(spark):
    tr = canonical_transfers(logs_of(spark, LEDGER), _no_rollbacks(spark))
    legs = L.legs(tr)
    bal = {NAMES[r.address]: r.balance for r in L.balances(legs).collect()}
    assert bal == {"A": "77", "B": "0", "C": "-7"}
    cnt = {NAMES[r.address]: r.send_count for r in L.send_counts(tr).collect()}
    assert cnt == {"A": 2, "B": 2, "C": 1}
    deltas = sorted((r.block_number, NAMES[r.address], r.delta) for r in L.block_deltas(legs).collect())
    assert deltas == [(100, "A", "70"), (100, "B", "30"), (101, "B", "0"), (102, "B", "-30"),
                      (103, "A", "7"), (103, "B", "0"), (103, "C", "-7")]
    hist = [(NAMES[r.address], r.new_balance) for r in
            L.balance_history(legs, bucket_blocks=2).orderBy("block_number", "transaction_index", "log_index", "leg").collect()]
    assert hist == [("A", "100"), ("A", "70"), ("B", "30"), ("B", "25"), ("B", "30"), ("B", "0"),
                    ("C", "-7"), ("A", "77"), ("A", "77"), ("B", "0")]


def test_rolling_volume_lookback_two(spark):
    tr = canonical_transfers(logs_of(spark, LEDGER), _no_rollbacks(spark))
    report = spark.createDataFrame([(TOKEN, b) for b in range(100, 106)], "token_address string, block_number bigint")
    got = [r.rolling_volume for r in L.rolling_volume(tr, 2, report=report).orderBy("block_number").collect()]
    assert got == ["130", "135", "35", "37", "7", "0"]


def test_rollback_to_101_equals_recomputation(spark):
    tr = canonical_transfers(logs_of(spark, LEDGER), _no_rollbacks(spark))
    got = {NAMES[r.address]: (r.balance, r.send_count) for r in undo_above(tr, 101).collect()}
    assert got == {"A": ("70", 1), "B": ("30", 1)}


def test_fork_replaced_block_and_signed_rows(spark):
    # block 102 first delivered moving 30, rolled back to 101, then redelivered moving 1
    fork = logs_of(spark, [r for r in LEDGER if r[0] <= 102], seq_of=lambda b: b - 99)
    winner = logs_of(spark, [(102, 0, 0, B, Z, 1)], seq_of=lambda b: 5, hash_of=lambda b: "h102w")
    logs = fork.unionByName(winner)
    rbs = spark.createDataFrame([("s", 4, 101)], "stream_id string, seq bigint, safe_block bigint")
    tr = canonical_transfers(logs, rbs)
    report = spark.createDataFrame([(TOKEN, 102)], "token_address string, block_number bigint")
    assert L.rolling_volume(tr, 2, report=report).first().rolling_volume == "6"
    live = sorted(tuple(r) for r in L.balance_history(L.legs(tr)).select(
        "address", "block_number", "log_index", "leg", "new_balance").collect())
    collapsed = sorted(tuple(r) for r in collapse_signed_rows(signed_balance_log(logs, rbs)).select(
        "address", "block_number", "log_index", "leg", "new_balance").collect())
    assert collapsed == live


def test_replayed_and_mixed_case_rows_count_once(spark):
    logs = logs_of(spark, LEDGER)
    replay = logs.withColumn("address", F.lower("address"))
    tr = canonical_transfers(logs.unionByName(replay), _no_rollbacks(spark))
    assert tr.count() == len(LEDGER)
    assert {r.token_address for r in tr.collect()} == {TOKEN}


def test_median_matches_spark_percentile(spark):
    from chainframe.operators.quantiles import median_value

    cases = [[5], [1, 2], [1, 2, 3, 4], [7, 7, 7, 1], [10**9, 3, 3, 10**9 + 1], [0, 2, 2, 9, 40, 41], list(range(5000))]
    for vals in cases:
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "b bigint")
        want = int(df.agg(F.percentile("b", 0.5)).first()[0])
        assert median_value(df, "b") == want, vals
    assert median_value(spark.createDataFrame([(None,)], "b bigint"), "b") is None
