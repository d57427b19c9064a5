"""Call decoding by selector, checked against Python's own ABI arithmetic."""

import json
import random

from chainframe.layouts import evm as A
from chainframe.operators.calls import decode_calls

SCHEMA = "block_number bigint, transaction_index int, address string, input string, output string"


def word(v: int) -> str:
    return (v % (1 << 256)).to_bytes(32, "big").hex()


def addr_word(a: str) -> str:
    return "0" * 24 + a[2:]


def dyn_bytes(raw: bytes) -> str:
    padded = raw + bytes(-len(raw) % 32)
    return word(len(raw)) + padded.hex()


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out, rejects = decode_calls(df, A.ALL_FUNCTIONS)
    got = {(r.block_number, r.transaction_index): r for r in out.collect()}
    return got, dict((r.reason, r.n) for r in rejects.collect())


def test_values_of_every_kind(spark):
    # made-up contract and holder addresses for the test
    token, owner = "0x" + "ab" * 20, "0x" + "0c" * 20
    rnd = random.Random(3)
    big = [0, 1, 10**9 - 1, 10**9, 2**255 - 1, 2**256 - 1] + [rnd.getrandbits(256) for _ in range(20)]
    signed = [0, -1, 1, -(2**255), 2**255 - 1] + [rnd.getrandbits(256) - 2**255 for _ in range(20)]
    rows, want = [], {}
    for i, v in enumerate(big):
        rows.append((1, i, token, "0x70a08231" + addr_word(owner), "0x" + word(v)))
        want[(1, i)] = ("balanceOf", {"_owner": owner}, {"_0": str(v)})
    for i, (a0, a1) in enumerate(zip(signed, reversed(signed))):
        args = addr_word(owner) + word(1) + word(-5) + word(7) + word(160) + dyn_bytes(b"\x01\x02")
        rows.append((2, i, token, "0x128acb08" + args, "0x" + word(a0) + word(a1)))
        want[(2, i)] = (
            "swap",
            {"recipient": owner, "zeroForOne": "true", "amountSpecified": "-5", "sqrtPriceLimitX96": "7",
             "data": "0x0102"},
            {"amount0": str(a0), "amount1": str(a1)},
        )
    rows.append((3, 0, token, "0x313ce567", "0x" + word(6)))
    want[(3, 0)] = ("decimals", {}, {"_0": "6"})
    text = "Made-up Token".encode()
    rows.append((3, 1, token, "0x95D89B41", "0x" + word(32) + dyn_bytes(text)))
    want[(3, 1)] = ("symbol", {}, {"_0": "Made-up Token"})
    ticks, spl = [-3, 0, 2**40], [2**150, 0, 1]
    head = word(64) + word(64 + 32 + 32 * len(ticks))
    body = word(len(ticks)) + "".join(word(t) for t in ticks) + word(len(spl)) + "".join(word(s) for s in spl)
    rows.append((3, 2, token, "0x883bdbfd" + word(32) + word(1) + word(60), "0x" + head + body))
    want[(3, 2)] = (
        "observe",
        {"secondsAgos": json.dumps(["60"], separators=(",", ":"))},
        {"tickCumulatives": json.dumps([str(t) for t in ticks], separators=(",", ":")),
         "secondsPerLiquidityCumulativeX128s": json.dumps([str(s) for s in spl], separators=(",", ":"))},
    )
    got, _ = run(spark, rows)
    assert set(got) == set(want)
    for k, (fn, args, rets) in want.items():
        r = got[k]
        assert (r.function, r.contract) == (fn, token)
        assert dict(r.args) == args, k
        assert dict(r.returns) == rets, k


def test_rejects_and_nulls(spark):
    token = "0x" + "ab" * 20  # made up for the test
    rows = [
        (1, 0, token, "0xdeadbeef", "0x"),  # unknown selector
        (1, 1, token, "0x70a08231", "0x" + word(5)),  # input too short for the owner word
        (1, 2, token, "0x18160ddd", None),  # output not recorded
        (1, 3, token, "0x18160ddd", "0x"),  # reverted
        (1, 4, token, "0x18160ddd", "0x" + word(5)[:40]),  # output too short
        (1, 5, token, "0x95d89b41", "0x" + word(32) + word(10**6)),  # string length beyond the data
    ]
    got, rejects = run(spark, rows)
    assert set(got) == {(1, i) for i in range(1, 6)}
    assert got[(1, 1)].args is None and dict(got[(1, 1)].returns) == {"_0": "5"}
    assert all(got[(1, i)].returns is None for i in range(2, 6))
    assert rejects == {
        "unknown_selector": 1, "short_input": 1, "output_not_recorded": 1, "reverted": 1, "short_output": 2,
    }
