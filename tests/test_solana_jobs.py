"""Instruction filters and traded volume against pandas and Python integers."""

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from chainframe.layouts import solana as S
from chainframe.plans import solana as P

from .test_solana import b58

SWAP_PREFIX = "f8c69e91e17587c8"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def body(data: str) -> str:
    return re.sub("^0x", "", data.lower())


def _bag(df):
    return Counter((r.slot, r.transaction_index, r.instruction_index, r.program_id, tuple(r.accounts), r.data)
                   for r in df.collect())


def _pandas_bag(rows):
    return Counter((r.slot, r.transaction_index, r.instruction_index, r.program_id, tuple(r.accounts), r.data)
                   for r in rows.itertuples())


def test_filter_instructions_by_prefix(spark, root):
    ins = pd.read_parquet(os.path.join(root, "sol_instructions.parquet"))
    program = P.pool_program(spark, root)
    prefixes = ["F8C69E91E17587C8", "2b04ed0b", "0a"]  # mixed case and widths on purpose
    got = _bag(P.filter_instructions(spark, root, program, prefixes))
    keep = ins[(ins.program_id == program) & ins.data.map(lambda d: any(body(d).startswith(p.lower()) for p in prefixes))]
    assert got == _pandas_bag(keep)


def test_filter_by_accounts_selects_roles(spark, root):
    ins = pd.read_parquet(os.path.join(root, "sol_instructions.parquet"))
    program = P.pool_program(spark, root)
    layout = next(l for l in S.WHIRLPOOL_INSTRUCTIONS if l.name == "swap")
    pos = layout.roles.index("whirlpool")
    swaps = ins[(ins.program_id == program) & ins.data.map(lambda d: body(d).startswith(SWAP_PREFIX))]
    pools = Counter(a[pos] for a in swaps.accounts if len(a) > pos)
    chosen = [p for p, _ in pools.most_common(2)]
    got = _bag(P.filter_by_accounts(spark, root, program, layout, {"whirlpool": chosen}))
    keep = swaps[swaps.accounts.map(lambda a: len(a) > pos and a[pos] in chosen)]
    assert got == _pandas_bag(keep)
    assert _bag(P.filter_by_accounts(spark, root, program, layout, {"whirlpool": []})) == Counter()


def _traded(msg: str):
    """(pool, a_to_b, input, output, lp fee, protocol fee) of a Traded event, or None."""
    h = body(msg)
    prefix = next(l.prefix for l in S.WHIRLPOOL_EVENTS if l.name == "Traded")
    if not re.fullmatch("([0-9a-f]{2})*", h) or not h.startswith(prefix):
        return None
    raw = bytes.fromhex(h)[8:]
    if len(raw) < 32 + 1 + 16 + 16 + 6 * 8:
        return None
    u64 = [int.from_bytes(raw[65 + 8 * k: 73 + 8 * k], "little") for k in range(6)]
    return b58(raw[:32]), raw[32] != 0, u64[0], u64[1], u64[4], u64[5]


def test_traded_volume_matches_python(spark, root):
    program = P.event_program(spark, root)
    ev = pd.read_parquet(os.path.join(root, "sol_events.parquet"))
    ev = ev[ev.program_id == program].drop_duplicates()
    exp = defaultdict(lambda: [0, 0, 0, 0, 0])
    for m in ev.msg:
        t = _traded(m)
        if t:
            acc = exp[(t[0], t[1])]
            acc[0] += 1
            for k in range(4):
                acc[k + 1] += t[k + 2]
    got = {(r.whirlpool, r.a_to_b): [r.n_trades, int(r.input_amount), int(r.output_amount), int(r.lp_fee),
                                     int(r.protocol_fee)]
           for r in P.whirlpool_traded_volume(spark, root).collect()}
    assert got == dict(exp)
    assert got


def test_latest_account_state_is_newest_slot_then_greatest_data(spark, root):
    rows = P.decode_account_states_outputs(spark, root).rows.collect()
    best, counts = {}, Counter()
    for r in rows:
        counts[r.account] += 1
        if r.account not in best or (r.slot, r.data) > (best[r.account].slot, best[r.account].data):
            best[r.account] = r
    got = {r.account: (r.kind, r.slot, dict(r.fields), r.n_snapshots)
           for r in P.latest_account_states(spark, root).collect()}
    assert got == {a: (b.kind, b.slot, dict(b.fields), counts[a]) for a, b in best.items()}
    assert got
