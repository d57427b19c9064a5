"""First-in, first-out matching of what wallets spend with what they received.

All units that an address receives of a token are numbered in order, so a lot is a range of numbers.
Units are spent in the same order, so a transfer out takes a range too, and lots and transfers match
where their ranges overlap.  No wallet is replayed transfer by transfer, and busy ones are split among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import wide
from ..functions.hexcodec import ZERO_ADDRESS
from ..session import fresh_dir
from .prefix import running_max, running_sum

KEY = ["token_address", "address"]
LIMBS = range(wide.N_LIMBS)


def _comparable(limbs: str) -> Column:
    """A wide number as an array, highest limb first, so that arrays compare as the numbers do."""
    return F.reverse(F.expr(wide.normalize_limbs_sql(limbs)))


def _zero(like: str) -> Column:
    return F.transform(like, lambda limb: F.lit(0).cast("bigint"))


def _less(a: str, b: str) -> str:
    """SQL for the limbs, lowest first, of the difference of two comparable numbers."""
    return f"reverse(zip_with({a}, {b}, (x, y) -> x - y))"


def numbered_units(transfers: DataFrame, range_blocks: int = 1000) -> DataFrame:
    """Each side of a transfer with ``upto``, the number of the last unit that its address received or spent so far.

    Units that an address sends without holding them have no lot.  Up to any transfer, they are as many as the
    units sent ever exceeded those received, so the running maximum of that excess is left out of the count.
    Transfers of nothing repeat the last number, and so take and give nothing.
    """
    place = F.struct("block_number", "log_index", "block_hash", "block_time")
    sides = F.inline(F.array(*[F.struct(F.col(c).alias("address"), F.lit(c == "from_address").alias("spent")) for c in ("from_address", "to_address")]))
    rows = transfers.where("from_address <> to_address").select("token_address", "block_number", place.alias("at"), "amount_limbs", sides)
    rows = rows.where(F.col("address") != ZERO_ADDRESS)
    flows = {f"{name}{j}": F.when(F.col("spent") == spent, F.col("amount_limbs")[j]).otherwise(0) for name, spent in (("given", True), ("got", False)) for j in LIMBS}
    sums = running_sum(rows.withColumns(flows).drop("amount_limbs"), KEY, ["at"], list(flows), "block_number", range_blocks)
    given, got = ("array(" + ", ".join(f"{name}{j}" for j in LIMBS) + ")" for name in ("given", "got"))
    excess = "array(" + ", ".join(f"given{j} - got{j}" for j in LIMBS) + ")"
    sums = sums.select(*KEY, "block_number", "at", "spent", _comparable(f"if(spent, {given}, {got})").alias("total"), _comparable(excess).alias("excess"))
    sums = running_max(sums, KEY, ["at"], "excess", "most", "block_number", range_blocks)
    none = _zero("excess")
    sums = sums.withColumn("uncovered", F.when(F.col("spent"), F.greatest("most", none)).otherwise(none))
    return sums.select(*KEY, "at", "spent", _comparable(_less("total", "uncovered")).alias("upto"))


def match_lots(transfers: DataFrame, range_blocks: int = 1000, parts: int | None = None) -> DataFrame:
    """One row per lot and transfer that took from it: ``acquired`` and ``spent`` places, and ``amount``.

    The ends of all ranges cut an address' units into pieces.  A piece belongs to the lot and the transfer out that end
    next.  Rows are sorted over ``parts`` tasks (the session's shuffle partitions unless given), however many one address
    has, and what ends in a later part is added from a table of each part's first and last rows.
    """
    spark = transfers.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_dir(spark, "numbered-units")  # written, so that a repeated task can't cut the parts elsewhere
    units = numbered_units(transfers, range_blocks).repartitionByRange(parts, *KEY, "upto")
    units.withColumn("part", F.spark_partition_id()).write.parquet(path)
    units = spark.read.parquet(path).select("*", F.when(~F.col("spent"), F.col("at")).alias("lot"), F.when(F.col("spent"), F.col("at")).alias("taker")).drop("spent")

    place = F.struct("upto", "at")
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in ("lot", "taker")]
    edges = units.groupBy("part", *KEY).agg(*first, F.max("upto").alias("upto"))
    back = Window.partitionBy(*KEY).orderBy(F.desc("part"))
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select("part", *KEY, *[F.last(c, True).over(later).alias(f"later_{c}") for c in ("lot", "taker")], F.lead("upto").over(back).alias("earlier"))
    # Only addresses that lie in several parts are left, at most two for each part.
    edges = edges.where("later_lot IS NOT NULL OR later_taker IS NOT NULL OR earlier IS NOT NULL")

    down = Window.partitionBy("part", *KEY).orderBy(F.desc("upto"), F.desc("at"))
    nearest = down.rowsBetween(Window.unboundedPreceding, 0)
    pieces = units.select("part", *KEY, "upto", *[F.last(c, True).over(nearest).alias(c) for c in ("lot", "taker")], F.lead("upto").over(down).alias("since"))
    pieces = pieces.join(edges, ["part", *KEY], "left").select(
        *KEY, "upto", F.coalesce("lot", "later_lot").alias("acquired"), F.coalesce("taker", "later_taker").alias("spent"),
        F.coalesce("since", "earlier", _zero("upto")).alias("since"),
    ).where("acquired IS NOT NULL AND spent IS NOT NULL AND upto <> since")
    pieces = pieces.withColumn("units", F.expr(_less("upto", "since")))
    return pieces.select(*KEY, "acquired", "spent", F.expr(wide.limbs_to_decimal_sql("units")).alias("amount"))
