"""Reorganisation report and tagged decode outputs against pandas."""

import os
import re

import pandas as pd
import pytest
from chainframe.plans import forks

WORD = re.compile(r"^0x[0-9a-fA-F]{64}$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_reorg_report_matches_python(spark, root):
    h = pd.read_parquet(os.path.join(root, "block_headers.parquet")).drop_duplicates(["stream_id", "seq"])
    logs = pd.read_parquet(os.path.join(root, "evm_logs.parquet"))
    rb = pd.read_parquet(os.path.join(root, "rollbacks.parquet")).drop_duplicates(["stream_id", "seq"])
    exp = {}
    for r in rb.itertuples():
        earlier = rb[(rb.stream_id == r.stream_id) & (rb.seq < r.seq)]
        v = h[(h.stream_id == r.stream_id) & (h.seq < r.seq) & (h.block_number > r.safe_block)]
        alive = [not any(e.seq > x.seq and e.safe_block < x.block_number for e in earlier.itertuples())
                 for x in v.itertuples()]
        v = v[alive]
        keys = set(zip(v.stream_id, v.seq, v.block_number, v.block_hash))
        ml = logs[[k in keys for k in zip(logs.stream_id, logs.seq, logs.block_number, logs.block_hash)]]
        exp[(r.stream_id, r.seq)] = (
            r.safe_block, v.block_number.nunique(), len(set(zip(ml.block_number, ml.block_hash, ml.log_index))),
            None if v.empty else int(v.block_number.min()), None if v.empty else int(v.block_number.max()),
        )
    got = {(x.stream_id, x.seq): (x.safe_block, x.depth, x.orphaned_logs, x.first_block, x.last_block)
           for x in forks.reorg_report(spark, root).collect()}
    assert got == exp


def _two_party(logs, topic0):
    m = logs.topic0.str.lower() == topic0
    ok = logs.apply(lambda r: len(r.topics) == 3 and all(WORD.match(t or "") for t in r.topics)
                    and bool(WORD.match(r.data or "")), axis=1)
    return logs[m & ok]


def _rows(logs, tag=None):
    return [
        ((tag,) if tag else ()) + (r.block_number, r.log_index, r.address.lower(), "0x" + r.topics[1][-40:].lower(),
                                   "0x" + r.topics[2][-40:].lower(), str(int(r.data[2:], 16)))
        for r in logs.itertuples()
    ]
