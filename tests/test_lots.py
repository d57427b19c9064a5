"""Spent lots and position lifetimes against plain Python that replays every wallet and position."""

import os
from collections import defaultdict, deque

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainframe.functions import wide
from chainframe.layouts import solana as S
from chainframe.operators.lots import match_lots
from chainframe.plans import solana, wallets
from tests import brute


def replay(transfers):
    """(token, address, acquired, spent, amount) of rows (token, place, from, to, amount), oldest lots first."""
    held, out = defaultdict(deque), []
    for token, place, sender, to, amount in sorted(transfers, key=lambda r: r[1]):
        if sender == to or not amount:
            continue
        lots, left = held[token, sender], amount
        while lots and left and sender != brute.ZERO:
            since, units = lots.popleft()
            taken = min(units, left)
            out.append((token, sender, since, place, str(taken)))
            left -= taken
            if units > taken:
                lots.appendleft((since, units - taken))
        if to != brute.ZERO:
            held[token, to].append((place, amount))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spent_lots_of_the_tables(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = brute.transfers(root)
    expected = replay([(r.token_address, (r.block_number, r.log_index), r.from_address, r.to_address, r.amount) for r in rows.itertuples()])
    times = {(r.block_number, r.log_index): r.block_time.tz_localize(None) for r in rows.itertuples()}
    got = wallets.spent_lots(spark, root).collect()
    assert expected and sorted((r[0], r[1], (r[2], r[3]), (r[5], r[6]), r.amount) for r in got) == expected
    assert all(pd.Timestamp(r.acquired_time) == times[r[2], r[3]] and pd.Timestamp(r.spent_time) == times[r[5], r[6]] for r in got)


@pytest.mark.parametrize("parts", [1, 7])
def test_one_busy_wallet_over_many_parts(spark, parts):
    """A wallet that spends more than it has, runs dry and fills up again; amounts of up to 77 digits are made up."""
    big = 10**76
    flows = [5, -3, -9, 4, -1, big, -big, 7, -2, -2, -2, -2, 1, 1, 1, -3, 2 * big, -big, -1, 6]
    rows = [("t", (i * 3, i % 2), *(("x", "w") if n > 0 else ("w", "x")), abs(n)) for i, n in enumerate(flows)] + [("t", (99, 0), "w", "w", 4), ("t", (99, 1), "w", "x", 0)]
    df = spark.createDataFrame([(t, *at, "h", a, b, str(n)) for t, at, a, b, n in rows], "token_address string, block_number long, log_index int, block_hash string, from_address string, to_address string, amount string")
    df = df.withColumns({"amount_limbs": wide.decimal_to_limbs("amount"), "block_time": F.lit(None).cast("timestamp")})
    got = match_lots(df, range_blocks=10, parts=parts).collect()
    assert sorted((r.token_address, r.address, tuple(r.acquired[:2]), tuple(r.spent[:2]), r.amount) for r in got) == replay(rows)


def test_no_transfers_give_no_lots(spark):
    df = spark.createDataFrame([], "token_address string, block_number long, log_index int, block_hash string, block_time timestamp, from_address string, to_address string, amount string, amount_limbs array<bigint>")
    assert match_lots(df).collect() == []


def lives(instructions):
    """Rows of lifetimes from (place, name, accounts, args), replayed in order."""
    current, out = {}, []
    for place, name, accounts, args in sorted(instructions, key=lambda r: r[0]):
        position = accounts.get("position") or accounts.get("bundledPosition")
        if position is None:
            continue
        if name in solana.POSITION_STEPS["open"]:
            current[position] = [*place, position, accounts.get("whirlpool"), int(args["tickLowerIndex"]), int(args["tickUpperIndex"]), 0, 0, None]
            out.append(current[position])
        elif position in current and name in solana.POSITION_STEPS["close"]:
            current.pop(position)[9] = place[0]
        elif position in current and name in solana.POSITION_STEPS["add"] + solana.POSITION_STEPS["remove"]:
            current[position][7 + name.startswith("decrease")] += int(args["liquidityAmount"])
    return sorted([(*r[:7], str(r[7]), str(r[8]), r[9]) for r in out])


def well_formed(name: str, data: bytes) -> bool:
    """Whether an instruction has exactly its arguments' bytes; some of the tables' are a byte short or long."""
    if name.endswith("LiquidityV2"):
        slices = 4 + 2 * int.from_bytes(data[41:45], "little") if data[40:41] == b"\1" else 0
        return len(data) == 41 + slices
    sizes = {"openPosition": 17, "openPositionWithMetadata": 18, "openBundledPosition": 18, "closePosition": 8, "closeBundledPosition": 10}
    return len(data) == sizes.get(name, 40)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positions_of_the_tables(spark, data_root, folder):
    """Arguments are read with Python from each instruction's bytes."""
    root, layouts = os.path.join(data_root, folder), {l.prefix: l for l in S.WHIRLPOOL_OTHER_INSTRUCTIONS}
    rows = []
    for r in brute.table(root, "pool_instructions").itertuples():
        data = bytes.fromhex(r.data.removeprefix("0x"))
        layout, args = layouts.get(data[:8].hex()), {}
        if layout is None or not well_formed(layout.name, data):
            continue
        if layout.name in solana.POSITION_STEPS["open"]:
            args = {"tickLowerIndex": int.from_bytes(data[-8:-4], "little", signed=True), "tickUpperIndex": int.from_bytes(data[-4:], "little", signed=True)}
        elif "creaseLiquidity" in layout.name:
            args = {"liquidityAmount": int.from_bytes(data[8:24], "little")}
        rows.append(((r.slot, r.transaction_index, r.instruction_index), layout.name, dict(zip(layout.roles, r.accounts)), args))
    expected = lives(rows)
    assert expected and sorted(map(tuple, solana.position_lifetimes(spark, root).collect()), key=lambda r: r[:3]) == expected


def test_positions_open_again_and_across_ranges(spark):
    """Made-up instructions: reopened without closing, closed twice, changed before opening and after closing."""
    ticks, more = {"tickLowerIndex": "-8", "tickUpperIndex": "16"}, {"liquidityAmount": str(2**127)}
    p = {"position": "P", "whirlpool": "W"}
    steps = [("increaseLiquidity", p, more), ("openPosition", p, ticks), ("increaseLiquidityV2", p, more), ("increaseLiquidity", p, more), ("openPositionWithMetadata", {"position": "P"}, ticks),
             ("decreaseLiquidity", p, more), ("closePosition", p, {}), ("decreaseLiquidityV2", p, more), ("closePosition", p, {}), ("openBundledPosition", {"bundledPosition": "P"}, ticks),
             ("increaseLiquidity", {"whirlpool": "W"}, more), ("closeBundledPosition", {"bundledPosition": "P"}, {}), ("openPosition", p, ticks)]
    rows = [((i * 4, 0, i % 3), *step) for i, step in enumerate(steps)]
    df = spark.createDataFrame([(*place, *step) for place, *step in rows], "slot long, transaction_index int, instruction_index int, instruction string, accounts map<string,string>, args map<string,string>")
    assert sorted(map(tuple, solana.lifetimes(df, range_slots=10).collect()), key=lambda r: r[:3]) == lives(rows)
