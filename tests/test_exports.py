"""Canonical log table, JSON export and chain-ordered preview against pandas."""

import os
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
import pytest

from chainframe.plans import logs as P

from . import brute

HEX = re.compile(r"^0x[0-9a-fA-F]*$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_export_rows_match_python(spark, root):
    tr = brute.transfers(root)
    got = Counter(tuple(r) for r in P.export_transfer_rows(spark, root).collect())
    exp = Counter(
        (r.block_number, r.log_index, int(pd.Timestamp(r.block_time).timestamp() // 1), r.token_address,
         r.from_address, r.to_address, str(r.amount))
        for r in tr.itertuples()
    )
    assert got == exp


def test_chain_ordered_preview_is_the_first_transfers(spark, root):
    tr = brute.transfers(root)
    pos = ["block_number", "transaction_index", "log_index"]
    rows = P.chain_ordered_rows(spark, root).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == min(100, len(tr))
    keys = [tuple(r[c] for c in pos) for r in rows]
    assert keys == sorted(keys, key=lambda k: tuple(-1 if v is None else v for v in k))
    ordered = tr.sort_values(pos, na_position="first")
    want = [tuple(None if v != v else int(v) for v in t) for t in ordered[pos].head(len(rows)).itertuples(index=False)]
    assert sorted(keys, key=str) == sorted(want, key=str)


def _int(v):
    return None if v is None or v != v else int(v)


def test_canonical_logs_match_python(spark, root):
    logs = brute.table(root, "evm_logs")
    rb = brute.table(root, "rollbacks")
    ok = logs.apply(
        lambda r: r.topics is not None and len(r.topics) > 0 and all(HEX.match(t or "") for t in r.topics)
        and bool(HEX.match(r.data or "")),
        axis=1,
    )
    canon = brute.canonical(logs[ok], rb)
    exp = Counter(
        (r.block_number, r.block_hash, _int(r.transaction_index), r.log_index, r.address.lower(), r.topic0.lower(),
         tuple(t.lower() for t in r.topics), r.data.lower(), r.seq)
        for r in canon.itertuples()
    )
    got = Counter(
        (r.block_number, r.block_hash, r.transaction_index, r.log_index, r.address, r.topic0, tuple(r.topics), r.data,
         r.seq)
        for r in P.canonical_logs(spark, root).collect()
    )
    assert got == exp


def test_quarantine_reasons_for_odd_topics(spark):
    # made-up topic arrays and data, corrupt on purpose
    rows = [([], "0x"), (["0xab"], "0x"), (["0xab", None], "0x"), (["0xzz"], "0x"), (["0x1", "0x2", "0x3", "0x4"], "0x1"),
            (["0x1", "0x2", "0x3", "0x4", "0xg"], "0x"), (["0x1", "0x2", "0x3", "0x4", "0x5"], "0x"), (["0x1"], "zz"),
            (["0x1", "0x2,0x3"], "0x")]
    df = spark.createDataFrame(rows, "topics array<string>, data string")
    got = [r.reason for r in df.select(F.expr(P.QUARANTINE_REASON_SQL).alias("reason")).collect()]
    assert got == ["no_topics", None, "topic_not_hex", "topic_not_hex", None, "topic_not_hex", None, "data_not_hex",
                   "topic_not_hex"]
