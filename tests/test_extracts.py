"""Incremental extract reruns and the Solana slot-range scan."""

import os
import re
from collections import Counter

import pandas as pd
import pytest

from chainframe.layouts import evm as A
from chainframe.plans import logs as P
from chainframe.plans import solana as S
from tests.brute import void_mask


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _bag(df):
    return Counter((r.block_number, r.block_hash, r.transaction_index, r.log_index, r.address, tuple(r.topics), r.data)
                   for r in df.collect())


def test_overlapping_reruns_equal_one_run(spark, root, tmp_path):
    blocks = pd.read_parquet(os.path.join(root, "evm_logs.parquet"), columns=["block_number"]).block_number
    lo, hi = int(blocks.min()), int(blocks.max())
    mid = (lo + hi) // 2
    def req(a, b):
        return P.LogRequest((A.ERC20_TRANSFER.topic0, A.ERC20_APPROVAL.topic0), None, a, b)

    once = _bag(P.incremental_extract_into(spark, root, str(tmp_path / "once"), req(lo, hi)))
    parts = str(tmp_path / "parts")
    P.incremental_extract_into(spark, root, parts, req(lo, mid))
    P.incremental_extract_into(spark, root, parts, req(mid - 5, hi))
    again = _bag(P.incremental_extract_into(spark, root, parts, req(lo, hi)))
    assert again == once
    assert once and max(once.values()) == 1


def test_runs_read_only_what_their_filter_lacks(spark, root, tmp_path):
    runs = P.extract_top_up(spark, root, str(tmp_path / "store")).collect()
    blocks, logs, heads, forks = (pd.read_parquet(os.path.join(root, f"{t}.parquet")) for t in ("block_headers", "evm_logs", "head_reports", "rollbacks"))
    final = heads.dropna().groupby("stream_id").finalized_number.max()

    def kept(rows):
        rows = rows[rows.block_number <= rows.stream_id.map(final)]
        return rows[~void_mask(rows, forks)]

    blocks = kept(blocks)[["block_number", "block_hash"]].drop_duplicates()
    logs = kept(logs).drop_duplicates(["block_number", "block_hash", "log_index"])
    lo, hi = pd.read_parquet(os.path.join(root, "block_headers.parquet")).block_number.agg(["min", "max"])
    first = blocks.block_number <= (lo + hi) // 2
    transfers, swaps = (logs[logs.topic0.str.lower() == e.topic0] for e in (A.ERC20_TRANSFER, A.V3_SWAP))
    early = (transfers.block_number <= (lo + hi) // 2).sum()
    assert [tuple(r) for r in runs] == [(1, first.sum(), early), (2, (~first).sum(), len(transfers) - early), (3, 0, 0), (4, len(blocks), len(swaps))]
    # Filters in one store don't mix, and logs of a run without its blocks are left out.
    swap = P.LogRequest((A.V3_SWAP.topic0.upper(),))
    store = P.RawExtract(spark, str(tmp_path / "store"), swap)
    assert store.rows().count() == len(swaps)
    P.write_batch(store.rows(), f"{store.folder}/logs", 7)
    assert P.incremental_extract_into(spark, root, str(tmp_path / "store"), swap).count() == len(swaps)


def test_slot_range_scan_matches_pandas(spark, root):
    ins = pd.read_parquet(os.path.join(root, "sol_instructions.parquet"))
    lo, hi = int(ins.slot.quantile(0.25)), int(ins.slot.quantile(0.75))
    got = Counter((r.slot, r.transaction_index, r.instruction_index, r.program_id, tuple(r.accounts), r.data)
                  for r in S.scan_solana_instructions(spark, root, lo, hi).collect())
    sel = ins[(ins.slot >= lo) & (ins.slot <= hi)]
    exp = Counter((r.slot, r.transaction_index, r.instruction_index, r.program_id, tuple(r.accounts),
                   "0x" + re.sub("^0x", "", r.data.lower()))
                  for r in sel.itertuples())
    assert got == exp
