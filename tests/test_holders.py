"""Concentration, audits, tracing, candles and restarts against plain Python over the same tables."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainframe.layouts.evm import V3_SWAP
from chainframe.operators import recovery
from chainframe.operators.quantiles import group_quantiles
from chainframe.operators.transfers import canonical_transfers
from chainframe.session import fresh_dir
from tests import brute
from tests.test_ledger_cases import LEDGER, NAMES, A, _no_rollbacks, logs_of

ZERO = brute.ZERO


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def transfers(root):
    return brute.transfers(root)


def plain_trace(rows, source):
    """One pass in chain order: a sender passes funds on from its first receipt."""
    reached = {source: None}
    for r in rows:
        if r[2] in reached and r[3] not in reached and r[3] != ZERO:
            reached[r[3]] = (r[0], r[1], r[2])
    return {a: v for a, v in reached.items() if a != source}


def test_a_restart_returns_to_the_cursor_and_goes_on(spark):
    transfers = canonical_transfers(logs_of(spark, LEDGER), _no_rollbacks(spark))
    at = {name: fresh_dir(spark, name) for name in ("crashed", "restored", "same", "done", "empty")}

    def amounts(folder):
        return {NAMES[r.address]: r.balance for r in recovery.balances(spark, folder).collect()}

    recovery.advance(spark, None, transfers, 102, at["crashed"])
    assert amounts(at["crashed"]) == {"A": "70", "B": "0"}
    restored, purged = recovery.restart(spark, at["crashed"], 100, at["restored"])
    assert amounts(restored) == {"A": "70", "B": "30"} and purged.count() == 3
    again, purged = recovery.restart(spark, restored, 100, at["same"])
    assert again == restored and purged.isEmpty()
    recovery.advance(spark, restored, transfers, 103, at["done"])
    assert amounts(at["done"]) == {"A": "77", "B": "0", "C": "-7"}
    with pytest.raises(RuntimeError, match="cursor is 200"):
        recovery.restart(spark, at["crashed"], 200, at["empty"])
    nothing, purged = recovery.restart(spark, at["crashed"], None, at["empty"])
    assert amounts(nothing) == {} and purged.count() == 6
    assert A in NAMES


def test_quantiles_are_values_that_occur(spark):
    values = {"a": [-5, 10, 20, 400], "b": [7], "c": [-1001, -1000, -999, 0, 0, 5000], "d": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v bigint")
    got = group_quantiles(rows, ["k"], "v", {"half": 50, "most": 95}).collect()
    assert {r.k: (r.half, r.most) for r in got} == {"a": (10, 400), "b": (7, 7), "c": (-999, 5000)}
    assert group_quantiles(rows.where(F.lit(False)), ["k"], "v", {"half": 50}).isEmpty()
