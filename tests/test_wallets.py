"""Activity, approvals, liquidity and funding families against plain Python over the same tables."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from chainframe.layouts.evm import ERC20_APPROVAL, V3_BURN, V3_COLLECT, V3_MINT
from chainframe.plans import wallets
from tests import brute

ZERO = brute.ZERO


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def transfers(root):
    return brute.transfers(root)


def test_hourly_activity(spark, root, transfers):
    hours = defaultdict(list)
    for r in transfers.itertuples():
        hours[r.token_address, r.block_time.floor("h").tz_localize(None)].append(r)
    expected, issued = {}, defaultdict(int)
    for (token, hour), rows in sorted(hours.items()):
        minted = sum(r.amount for r in rows if r.from_address == ZERO)
        burned = sum(r.amount for r in rows if r.to_address == ZERO)
        issued[token] += minted - burned
        active = {a for r in rows for a in (r.from_address, r.to_address)} - {ZERO}
        expected[token, hour] = (len(rows), str(sum(r.amount for r in rows)), len(active), str(minted), str(burned), str(issued[token]))
    assert {(r.token_address, pd.Timestamp(r.hour)): tuple(r[2:]) for r in wallets.token_activity(spark, root).collect()} == expected


def valid_logs(root, *events):
    """Surviving logs of the events with the right number of hexadecimal topics and words, once each, in chain order."""
    logs = brute.table(root, "evm_logs")
    by_topic = {e.topic0: e for e in events}
    logs = logs[logs.topic0.str.lower().isin(by_topic)]

    def good(r):
        e = by_topic[r.topic0.lower()]
        words = (r.data or "")[2:]
        return len(r.topics) == 1 + len(e.indexed) and all(brute.HEX64.match(t or "") for t in r.topics) and len(words) == 64 * len(e.plain) and set(words.lower()) <= set("0123456789abcdef")

    logs = brute.canonical(logs[[good(r) for r in logs.itertuples()]], brute.table(root, "rollbacks"))
    for r in logs.sort_values(["block_number", "log_index"]).itertuples():
        yield by_topic[r.topic0.lower()], r, [int(r.data[i : i + 64], 16) for i in range(2, len(r.data), 64)]


def test_standing_approvals_and_what_they_risk(spark, root, transfers):
    balances, standing = defaultdict(int), {}
    for leg in brute.legs(transfers).itertuples():
        balances[leg.token_address, leg.address] += leg.delta
    for _, r, (value,) in valid_logs(root, ERC20_APPROVAL):
        standing[r.address.lower(), *["0x" + t[-40:].lower() for t in r.topics[1:]]] = (value, r.block_number)
    expected = {
        k: (str(v), block, str(balances[k[:2]]), str(max(0, min(v, balances[k[:2]])))) for k, (v, block) in standing.items() if v
    }
    assert {tuple(r[:3]): tuple(r[3:]) for r in wallets.allowance_risk(spark, root).collect()} == expected
    assert expected


def test_liquidity_positions_add_up(spark, root):
    signed = lambda t: int(t, 16) - (1 << 256 if int(t, 16) >> 255 else 0)
    expected = defaultdict(lambda: [0] * 7)
    for e, r, words in valid_logs(root, V3_MINT, V3_BURN, V3_COLLECT):
        sums = expected[r.address.lower(), "0x" + r.topics[1][-40:].lower(), signed(r.topics[2]), signed(r.topics[3])]
        at = {"Mint": 1, "Burn": 3, "Collect": 5}[e.name]
        sums[at] += words[-2]
        sums[at + 1] += words[-1]
        sums[0] += {"Mint": 1, "Burn": -1, "Collect": 0}[e.name] * words[-3]
    assert {tuple(r[:4]): list(map(int, r[4:])) for r in wallets.liquidity_positions(spark, root).collect()} == expected
    assert expected


def plain_families(rows):
    """``rows``: (from, to) in chain order."""
    funder = {}
    for a, b in rows:
        funder.setdefault(a, None)
        funder.setdefault(b, a)
    found = {}
    for a in funder:
        top, steps = a, 0
        while funder[top]:
            top, steps = funder[top], steps + 1
        found[a] = (funder[a], top, steps)
    sizes = Counter(top for _, top, _ in found.values())
    return {a: (*v, sizes[v[1]]) for a, v in found.items()}


def test_funding_families(spark, root, transfers):
    moved = transfers[(transfers.amount > 0) & (transfers.from_address != transfers.to_address) & (transfers.from_address != ZERO) & (transfers.to_address != ZERO)]
    moved = moved.sort_values(["block_number", "log_index"])
    assert {r[0]: tuple(r[1:]) for r in wallets.funding_families(spark, root).collect()} == plain_families(zip(moved.from_address, moved.to_address))


def test_long_chains_of_funders_are_followed_to_their_end(spark):
    rows = [("A", "B"), ("C", "B"), ("B", "C"), ("B", "D")] + [(f"w{i}", f"w{i + 1}") for i in range(21)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "at int, from_address string, to_address string")
    got = {r[0]: tuple(r[1:]) for r in wallets.families(spark, frame).collect()}
    assert got == plain_families(rows) and got["w21"] == ("w20", "w0", 21, 22) and got["D"] == ("B", "A", 2, 3)
    assert wallets.families(spark, frame.limit(0)).isEmpty()
