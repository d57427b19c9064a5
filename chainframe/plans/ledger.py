"""Ledger jobs over the canonical chain's ERC-20 transfers.

Each job takes the folder of landed tables and returns a DataFrame; nothing
is collected.  Transfers are those of surviving deliveries (rows voided by a
later rollback dropped) counted once per (block_number, block_hash, log_index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wide
from ..functions.hexcodec import ZERO_ADDRESS
from ..operators import ledger as L
from ..operators.quantiles import median_value
from ..operators.transfers import TRANSFER_COLUMNS, canonical_transfers
from ..sources.tables import Tables


def transfers_of(spark: SparkSession, root: str, carry: tuple[str, ...] = (), **kw) -> DataFrame:
    """Canonical transfers with only the fields the ledgers need, unless ``carry`` names more."""
    t = Tables(spark, root)
    return canonical_transfers(t.evm_logs, t.rollbacks, carry=carry, **kw)


def erc20_transfers(spark: SparkSession, root: str, from_block=None, to_block=None, tokens=None) -> DataFrame:
    """Flat table of canonical transfers: parties, exact amount, token, time, position."""
    return transfers_of(
        spark, root, carry=("block_time", "transaction_hash"), from_block=from_block, to_block=to_block, tokens=tokens
    ).select(
        *TRANSFER_COLUMNS
    )


def transfer_legs(spark: SparkSession, root: str) -> DataFrame:
    """Debit then credit leg of each canonical transfer, zero-address sides dropped."""
    return L.legs(transfers_of(spark, root)).select(
        "token_address", "address", "block_number", "transaction_index", "log_index", "leg", "delta"
    )


def token_balances(spark: SparkSession, root: str) -> DataFrame:
    """Credits minus debits per token and address; zero and negative kept."""
    return L.balances(L.legs(transfers_of(spark, root)))


def transfer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transfers sent per token and sender, mints excluded."""
    return L.send_counts(transfers_of(spark, root))


def block_balance_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Net balance change per token, address and block."""
    return L.block_deltas(L.legs(transfers_of(spark, root)))


def balance_history(spark: SparkSession, root: str, bucket_blocks: int = 1000) -> DataFrame:
    """Balance of each holder after every debit and credit, in chain order.

    Fails when a transfer has no transaction_index, since chain order would
    then be undefined.
    """
    legs = L.legs(transfers_of(spark, root), require_tx_index=True)
    return L.balance_history(legs, bucket_blocks).select(
        "token_address", "address", "block_number", "transaction_index", "log_index", "leg", "new_balance"
    )


def rolling_volume(spark: SparkSession, root: str, lookback: int = 14400) -> DataFrame:
    """Per token, exact transfer volume of the last ``lookback`` blocks at each block with a transfer."""
    return L.rolling_volume(transfers_of(spark, root), lookback)


def touched_addresses(spark: SparkSession, root: str, batch_blocks: int = 100) -> DataFrame:
    """Distinct non-zero addresses per token and block batch, flagged when they sent."""
    return L.touched_addresses(transfers_of(spark, root), batch_blocks)


def split_block(transfers: DataFrame) -> int:
    """Median block number of the transfers (a single scalar reaches the driver)."""
    return median_value(transfers, "block_number")


def apply_batch_to_state(spark: SparkSession, root: str, split: int | None = None) -> DataFrame:
    """Add a batch's deltas to stored balances of the touched keys.

    The stored state is the balances of blocks below ``split`` (default: the
    median block of the logs), and the batch is every leg at or above it.
    """
    tr = transfers_of(spark, root)
    if split is None:
        split = median_value(Tables(spark, root).evm_logs, "block_number")
    legs = L.legs(tr)
    state = L.balances(legs.where(F.col("block_number") < split))
    return L.add_deltas_to_state(state, legs.where(F.col("block_number") >= split))


def exact_wide_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per token: exact minted, burned and net supply (mints minus burns)."""
    tr = transfers_of(spark, root)
    neg = wide.negate_limbs_sql("amount_limbs")
    zero = "array(" + ", ".join(["0L"] * wide.N_LIMBS) + ")"
    flows = tr.where((F.col("from_address") == ZERO_ADDRESS) | (F.col("to_address") == ZERO_ADDRESS)).select(
        "token_address",
        F.expr(f"if(from_address = '{ZERO_ADDRESS}', amount_limbs, {zero})").alias("_m"),
        F.expr(f"if(to_address = '{ZERO_ADDRESS}', amount_limbs, {zero})").alias("_b"),
        F.expr(
            f"{wide.add_limbs_sql(f'if(from_address = {chr(39)}{ZERO_ADDRESS}{chr(39)}, amount_limbs, {zero})', f'if(to_address = {chr(39)}{ZERO_ADDRESS}{chr(39)}, {neg}, {zero})')}"
        ).alias("_n"),
    )
    return flows.groupBy("token_address").agg(
        wide.sum_limbs("_m").alias("minted"),
        wide.sum_limbs("_b").alias("burned"),
        wide.sum_limbs("_n").alias("net_supply"),
    )


def custom_transform(spark: SparkSession, root: str, fns=None) -> DataFrame:
    """Chain user functions over the decoded transfers; each may change the row count.

    By default: split transfers into legs (two rows per transfer), then keep
    the non-zero ones, with their amounts still exact.
    """
    from ..streaming.hooks import apply_transforms

    fns = fns or (L.legs, lambda df: df.where(F.col("delta") != "0"))
    return apply_transforms(transfers_of(spark, root, carry=("block_time", "transaction_hash")), *fns).select(
        "token_address", "address", "block_number", "transaction_index", "log_index", "leg", "delta"
    )


def canonical_transfers_sql(zero: str = ZERO_ADDRESS) -> str:
    """DuckDB CTEs ``rb`` and ``t``: valid transfers of surviving deliveries, once per log."""
    from ..operators.transfers import TRANSFER_TOPIC

    return f"""
rb AS (SELECT DISTINCT stream_id, seq, safe_block FROM rollbacks),
l AS (
  SELECT * FROM evm_logs e
  WHERE lower(topic0) = '{TRANSFER_TOPIC}' AND len(topics) = 3
    AND len(list_filter(topics, lambda x: NOT coalesce(regexp_full_match(x, '0x[0-9a-fA-F]{{64}}'), false))) = 0
    AND coalesce(regexp_full_match(data, '0x[0-9a-fA-F]{{64}}'), false)
    AND NOT EXISTS (SELECT 1 FROM rb WHERE rb.stream_id = e.stream_id AND rb.seq > e.seq
                    AND rb.safe_block < e.block_number)),
t AS (
  SELECT DISTINCT ON (block_number, block_hash, log_index) *,
         lower(address) AS token_address,
         '0x' || lower(substr(topics[2], 27)) AS from_address,
         '0x' || lower(substr(topics[3], 27)) AS to_address
  FROM l ORDER BY block_number, block_hash, log_index, seq)"""


TRANSFER_COUNTS_SQL = f"""
WITH {canonical_transfers_sql()}
SELECT token_address, from_address AS address, count(*) AS send_count
FROM t WHERE from_address <> '{ZERO_ADDRESS}' GROUP BY 1, 2
"""

TOUCHED_ADDRESSES_SQL = f"""
WITH {canonical_transfers_sql()},
sides AS (
  SELECT block_number // 100 AS batch_id, token_address, from_address AS address, true AS sent FROM t
  UNION ALL
  SELECT block_number // 100, token_address, to_address, false FROM t)
SELECT batch_id, token_address, address, bool_or(sent) AS sent
FROM sides WHERE address <> '{ZERO_ADDRESS}' GROUP BY 1, 2, 3
"""
