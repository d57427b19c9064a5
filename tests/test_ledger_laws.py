"""Transfers, legs, per-block deltas and state undo/restore against plain-Python ledgers."""

import os
from collections import Counter, defaultdict

import pytest

from chainframe.plans import forks as K
from chainframe.plans import ledger as P

from . import brute

ZERO = brute.ZERO


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    root = os.path.join(data_root, request.param)
    tr = brute.transfers(root)
    return root, tr, brute.legs(tr)


def test_transfers_match_python(spark, case):
    root, tr, _ = case
    cols = ["block_number", "transaction_index", "log_index", "token_address", "from_address", "to_address"]
    got = Counter(
        tuple(r[c] for c in cols) + (r.amount,) for r in P.erc20_transfers(spark, root).collect()
    )
    exp = Counter(
        (r.block_number, None if r.transaction_index != r.transaction_index else int(r.transaction_index),
         r.log_index, r.token_address, r.from_address, r.to_address, str(r.amount))
        for r in tr.itertuples()
    )
    assert got == exp


def test_legs_match_python(spark, case):
    root, _, legs = case
    got = sorted((r.token_address, r.address, r.block_number, r.log_index, r.leg, r.delta)
                 for r in P.transfer_legs(spark, root).collect())
    exp = sorted((r.token_address, r.address, r.block_number, r.log_index, r.leg, str(r.delta))
                 for r in legs.itertuples())
    assert got == exp
    assert all(a != ZERO for _, a, *_ in got)


def test_block_deltas_match_python(spark, case):
    root, _, legs = case
    exp = defaultdict(int)
    for r in legs.itertuples():
        exp[(r.token_address, r.address, r.block_number)] += r.delta
    got = {(r.token_address, r.address, r.block_number): r.delta for r in P.block_balance_deltas(spark, root).collect()}
    assert got == {k: str(v) for k, v in exp.items()}


def _balances(legs, upto=None):
    bal, sends = defaultdict(int), defaultdict(int)
    for r in legs.itertuples():
        if upto is None or r.block_number <= upto:
            bal[(r.token_address, r.address)] += r.delta
            if r.leg == 0:
                sends[(r.token_address, r.address)] += 1
    return bal, sends


def test_rollback_equals_recomputation_up_to_safe_block(spark, case):
    root, _, legs = case
    c = int(legs.block_number.median())
    bal, sends = _balances(legs, c)
    got = {(r.token_address, r.address): (r.balance, r.send_count) for r in K.rollback_balances(spark, root, c).collect()}
    assert got == {k: (str(v), sends.get(k, 0)) for k, v in bal.items()}


def test_restore_equals_balances_up_to_cursor(spark, case):
    root, _, legs = case
    c = int(legs.block_number.quantile(0.3))
    bal, _ = _balances(legs, c)
    last = defaultdict(int)
    for r in legs.itertuples():
        if r.block_number <= c:
            last[(r.token_address, r.address)] = max(last[(r.token_address, r.address)], r.block_number)
    got = {(r.token_address, r.address): (r.balance, r.as_of_block)
           for r in K.restore_state_as_of(spark, root, c).collect()}
    assert got == {k: (str(v), last[k]) for k, v in bal.items()}


def test_applying_a_batch_gives_full_balances(spark, case):
    root, _, legs = case
    split = int(legs.block_number.median())
    before = defaultdict(int)
    full, _ = _balances(legs)
    touched = set()
    for r in legs.itertuples():
        if r.block_number < split:
            before[(r.token_address, r.address)] += r.delta
        else:
            touched.add((r.token_address, r.address))
    got = {(r.token_address, r.address): (r.old_balance, r.new_balance)
           for r in P.apply_batch_to_state(spark, root, split).collect()}
    assert got == {k: (str(before.get(k, 0)), str(full[k])) for k in touched}
