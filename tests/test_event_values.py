"""Decoded pool, pair and factory events, registries and child swaps against plain Python over the same tables."""

import os
from collections import Counter

import pytest
from chainframe.plans import  ledger, views
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def logs(root):
    return brute.table(root, "evm_logs")


def plain_value(word, kind):
    if kind == "address":
        return "0x" + word[-40:].lower()
    n = int(word, 16)
    return str(n - (n >> 255 << 256) if kind.startswith("int") else n)


def plain_events(logs, *events):
    """(event name, row, fields) of each log that has exactly the event's topics and words."""
    by_topic = {e.topic0: e for e in events}
    for r in logs.itertuples():
        e = by_topic.get((r.topic0 or "").lower())
        data = (r.data or "")[2:]
        if not e or len(r.topics) != 1 + len(e.indexed) or len(data) != 64 * len(e.plain):
            continue
        if not all(brute.HEX64.match(t or "") for t in r.topics) or set(data.lower()) - set("0123456789abcdef"):
            continue
        topics, words = iter(r.topics[1:]), iter(data[i : i + 64] for i in range(0, len(data), 64))
        yield e.name, r, {p.name: plain_value(next(topics if p.indexed else words), p.type) for p in e.params}


def bag(df):
    return Counter(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect())


def place(r):
    return r.block_number, -1 if r.transaction_index != r.transaction_index or r.transaction_index is None else r.transaction_index, r.log_index


def test_window_state_at_a_restart(spark, root):
    blocks = Counter()
    for r in brute.transfers(root).itertuples():
        blocks[r.token_address, r.block_number] += r.amount
    first, last = min(b for _, b in blocks), max(b for _, b in blocks)
    for cursor, lookback in (((first + last) // 2, 300), (first, 14400)):
        seen = {k for k in blocks if max(first, cursor - lookback + 1) <= k[1] <= cursor}
        rows = views.warm_start_window(spark, root, cursor, first, lookback).collect()
        assert {(r.token_address, r.block_number): r.block_sum for r in rows} == {k: str(blocks[k]) for k in seen}
        assert len(rows) == len(seen) > 0


def test_chained_transforms_may_change_the_row_count(spark, root):
    legs = brute.legs(brute.transfers(root))
    legs = legs[[d != 0 for d in legs.delta]]
    expected = Counter(zip(legs.token_address, legs.address, legs.block_number, legs.log_index, legs.leg, map(str, legs.delta)))
    assert bag(ledger.custom_transform(spark, root).drop("transaction_index")) == expected
