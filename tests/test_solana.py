import os
import random

from pyspark.sql import functions as F

from chainframe.functions import hexcodec as H
from chainframe.layouts import solana as S
from chainframe.operators import borsh as B

ALPHA = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def b58(raw: bytes) -> str:
    n = int.from_bytes(raw, "big")
    out = ""
    while n:
        n, r = divmod(n, 58)
        out = ALPHA[r] + out
    return "1" * (len(raw) - len(raw.lstrip(b"\0"))) + out


def test_base58_matches_python(spark):
    rnd = random.Random(7)
    vals = [bytes(32), b"\0\0" + bytes([1]) * 30, bytes([255]) * 32] + [rnd.randbytes(32) for _ in range(200)]
    df = spark.createDataFrame([(v.hex(),) for v in vals], "h string")
    got = [r.b for r in df.select(F.expr(H.base58_sql("h")).alias("b")).collect()]
    assert got == [b58(v) for v in vals]


def _ins(spark, rows):
    return spark.createDataFrame(
        rows, "slot bigint, transaction_index int, instruction_index int, program_id string, accounts array<string>, data string"
    )


def test_spl_transfer_payload(spark):
    # made-up accounts for the test
    rows = [(1, 0, 0, "P", ["a1", "a2", "a3"], "0x0340420f0000000000"), (1, 0, 1, "P", ["a1"], "0x0340420f00")]
    d = B.decode_instructions(_ins(spark, rows), "P", S.SPL_INSTRUCTIONS)
    got = d.rows.collect()
    assert len(got) == 1
    r = got[0]
    assert r.instruction == "transfer" and r.args["amount"] == "1000000"
    assert r.accounts["source"] == "a1" and r.accounts["signers"] is None
    assert [x.reason for x in d.rejects.collect()] == ["bad_length"]


def test_whirlpool_swap_payload(spark):
    data = "0xf8c69e91e17587c840420f0000000000301b0f0000000000000000000000000001000000000000000100"
    rows = [(1, 0, 0, "W", [f"acc{i}" for i in range(11)], data), (1, 0, 1, "W", [], "0xdeadbeefdeadbeef00")]
    d = B.decode_instructions(_ins(spark, rows), "W", S.WHIRLPOOL_INSTRUCTIONS)
    r = d.rows.collect()[0]
    assert r.instruction == "swap"
    assert r.args["amount"] == "1000000" and r.args["otherAmountThreshold"] == "990000"
    assert r.args["sqrtPriceLimit"] == str(2**64)
    assert r.args["amountSpecifiedIsInput"] == "true" and r.args["aToB"] == "false"
    assert r.accounts["whirlpool"] == "acc2"
    assert [x.reason for x in d.rejects.collect()] == ["unknown_prefix"]


def test_swap_v2_with_remaining_accounts(spark):
    body = "2b04ed0b1ac91e62" + (5).to_bytes(8, "little").hex() + (6).to_bytes(8, "little").hex()
    body += (7).to_bytes(16, "little").hex() + "01" + "00"
    none = body + "00"
    some = body + "01" + (2).to_bytes(4, "little").hex() + "0003" + "0601"
    rows = [(1, 0, 0, "W", ["x"] * 15, "0x" + none), (1, 0, 1, "W", ["x"] * 15, "0x" + some)]
    got = {r.instruction_index: r for r in B.decode_instructions(_ins(spark, rows), "W", S.WHIRLPOOL_SWAPS).rows.collect()}
    assert got[0].args["remainingAccountsInfo"] is None
    info = got[1].args["remainingAccountsInfo"]
    assert '"accountsType":"TransferHookA"' in info and '"SupplementalTickArrays"' in info


def test_signed_little_endian(spark):
    df = spark.createDataFrame([("feffffff",), ("0a000000",), ("ffffffffffffffffffffffffffffffff",)], "h string")
    r = df.select(
        F.expr(H.le_int_sql("h", "0", 4)).alias("i32"),
        F.expr(H.le_int_sql("h", "0", 16)).alias("i128"),
    ).collect()
    assert r[0].i32 == "-2" and r[1].i32 == "10" and r[2].i128 == "-1"


def test_account_states_rejects_short_data(spark, sf001):
    from chainframe.plans import solana as P

    d = P.decode_account_states_outputs(spark, sf001)
    ok = d.rows.groupBy("kind").count().collect()
    assert {r.kind for r in ok} <= {"MintAccount", "TokenAccount", "FeeTier"}
    for r in d.rejects.collect():
        assert r.reason in ("short_data", "not_hex")
