"""Very large balances, and signed rows of blocks that several rollbacks void.  All rows are made up."""

from pyspark.sql import functions as F

from chainframe.functions import wide
from chainframe.operators.forks import cancelling_rows


def test_text_beyond_81_digits_keeps_every_digit(spark):
    numbers = [10**81 + 7, -(10**85) - 3, 10**89 + 12345678901234567890, 0, -1, 2**256 - 1]
    df = spark.createDataFrame([(str(n),) for n in numbers], "t string")
    got = df.select(F.expr(wide.limbs_to_decimal_sql(wide.decimal_to_limbs_sql("t"))).alias("t")).collect()
    assert [int(r.t) for r in got] == numbers


def test_a_row_voided_twice_is_cancelled_once(spark):
    rows = spark.createDataFrame([("s", 1, 10, "a"), ("s", 2, 11, "b"), ("s", 4, 11, "c")], "stream_id string, seq long, block_number long, v string")
    rollbacks = spark.createDataFrame([("s", 3, 10), ("s", 5, 9)], "stream_id string, seq long, safe_block long")
    assert sorted((r.v, r.sign) for r in cancelling_rows(rows, rollbacks).collect()) == [("a", -1), ("b", -1), ("c", -1)]


def test_text_of_sums_with_limbs_of_either_sign(spark):
    base = wide.BASE
    rows = [[0] * 9, [-1] + [0] * 8, [0] * 8 + [-5], [base, -1] * 4 + [1], [-base, 1] * 4 + [-1], [3 * 10**18] * 9, [-3 * 10**18] * 9]
    sums = spark.createDataFrame(rows, ", ".join(f"s{j} long" for j in range(9)))
    texts = [r.text for r in wide.with_decimal_text(sums, sums.columns, "text").collect()]
    assert texts == [str(sum(x * base**j for j, x in enumerate(r))) for r in rows]
