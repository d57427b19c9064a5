from collections import defaultdict

from chainframe.plans import ledger as P

from . import brute


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_token_balances_match_python_integers(spark, sf001):
    legs = brute.legs(brute.transfers(sf001))
    exp = defaultdict(int)
    for r in legs.itertuples():
        exp[(r.token_address, r.address)] += r.delta
    got = {(r.token_address, r.address): r.balance for r in P.token_balances(spark, sf001).collect()}
    assert got == {k: str(v) for k, v in exp.items()}


def test_transfer_counts(spark, sf001):
    tr = brute.transfers(sf001)
    tr = tr[tr.from_address != brute.ZERO]
    exp = tr.groupby(["token_address", "from_address"]).size().to_dict()
    got = {(r.token_address, r.address): r.send_count for r in P.transfer_counts(spark, sf001).collect()}
    assert got == exp


def test_balance_history_running_sums(spark, sf001):
    legs = brute.legs(brute.transfers(sf001)).sort_values(
        ["token_address", "address", "block_number", "transaction_index", "log_index", "leg"]
    )
    run = defaultdict(int)
    exp = []
    for r in legs.itertuples():
        run[(r.token_address, r.address)] += r.delta
        exp.append((r.token_address, r.address, r.block_number, r.log_index, r.leg, str(run[(r.token_address, r.address)])))
    # small buckets exercise the cross-bucket offsets
    got = _rows(P.balance_history(spark, sf001, bucket_blocks=7), ["token_address", "address", "block_number", "log_index", "leg", "new_balance"])
    assert got == sorted(exp)


def test_rolling_volume(spark, sf001):
    tr = brute.transfers(sf001)
    lookback = 50
    per_block = tr.groupby(["token_address", "block_number"])["amount"].apply(lambda s: sum(int(x) for x in s)).to_dict()
    exp = {}
    for (tok, b) in per_block:
        exp[(tok, b)] = str(sum(v for (t2, b2), v in per_block.items() if t2 == tok and b - lookback < b2 <= b))
    got = {(r.token_address, r.block_number): r.rolling_volume for r in P.rolling_volume(spark, sf001, lookback).collect()}
    assert got == exp


def test_exact_wide_sum_is_mints_minus_burns(spark, sf001):
    tr = brute.transfers(sf001)
    exp = {}
    for r in tr.itertuples():
        m = r.amount if r.from_address == brute.ZERO else 0
        b = r.amount if r.to_address == brute.ZERO else 0
        if r.from_address == brute.ZERO or r.to_address == brute.ZERO:
            e = exp.setdefault(r.token_address, [0, 0])
            e[0] += m
            e[1] += b
    got = {r.token_address: (r.minted, r.burned, r.net_supply) for r in P.exact_wide_sum(spark, sf001).collect()}
    assert got == {k: (str(a), str(b), str(a - b)) for k, (a, b) in exp.items()}


def test_sums_of_large_amounts_do_not_overflow(spark):
    from chainframe.functions import wide

    # made-up amounts near 2^256, many per key, to stress per-limb sums
    vals = [(2**256 - 1 - i * 7919) for i in range(400)]
    df = spark.createDataFrame([(i % 2, format(v, "064x")) for i, v in enumerate(vals)], "k int, h string")
    limbs = df.selectExpr("k", f"{wide.hex_to_limbs_sql('h')} as l")
    got = {r.k: r.s for r in limbs.groupBy("k").agg(wide.sum_limbs("l").alias("s")).collect()}
    assert got == {k: str(sum(v for i, v in enumerate(vals) if i % 2 == k)) for k in (0, 1)}
