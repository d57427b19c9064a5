"""ERC-20 transfers: validation, canonical selection and decoding.

Amounts are kept twice: as exact base-10 text for output, and as base-10^9
limbs (``amount_limbs``) so that ledgers sum them without re-parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import hexcodec as H
from ..functions import wide
from ..layouts.evm import ERC20_APPROVAL, ERC20_TRANSFER
from .canonical import drop_void, once_per_log

TRANSFER_TOPIC = ERC20_TRANSFER.topic0
APPROVAL_TOPIC = ERC20_APPROVAL.topic0

# Exactly three topics, each a 64-digit hex word, tested element by element
# (no lambda) so the check stays in generated code on the hot path.
THREE_HEX_TOPICS_SQL = "size(topics) = 3 AND " + " AND ".join(
    f"coalesce(try_element_at(topics, {i}) rlike '^0x[0-9a-fA-F]{{64}}$', false)" for i in (1, 2, 3)
)

VALID_TWO_PARTY_SQL = f"{THREE_HEX_TOPICS_SQL} AND coalesce(data rlike '^0x[0-9a-fA-F]{{64}}$', false)"

REJECT_REASON_SQL = (
    "CASE WHEN size(topics) <> 3 THEN 'topic_count' "
    f"WHEN NOT ({THREE_HEX_TOPICS_SQL}) THEN 'topic_not_hex' "
    "WHEN NOT coalesce(data rlike '^0x([0-9a-fA-F]{2})*$', false) THEN 'data_not_hex' "
    "WHEN length(data) <> 66 THEN 'data_length' END"
)


def with_topic(logs: DataFrame, topic0: str) -> DataFrame:
    return logs.where(F.lower("topic0") == topic0)


def valid_two_party(logs: DataFrame, topic0: str = TRANSFER_TOPIC) -> DataFrame:
    """Logs of ``topic0`` with three 64-digit topics and exactly one data word."""
    return with_topic(logs, topic0).where(F.expr(VALID_TWO_PARTY_SQL))


def two_party_rejects(logs: DataFrame, topic0: str = TRANSFER_TOPIC) -> DataFrame:
    """Matching logs that cannot be decoded, with the reason."""
    return with_topic(logs, topic0).withColumn("reason", F.expr(REJECT_REASON_SQL)).where(F.col("reason").isNotNull())


def decode_two_party(valid: DataFrame, a: str = "from_address", b: str = "to_address", v: str = "amount") -> DataFrame:
    """Add party columns from topics 1 and 2, and the data word as exact text and limbs."""
    word = "substring(lower(data), 3, 64)"
    df = (
        valid.withColumn("token_address", F.lower("address"))
        .withColumn(a, F.expr(H.address_of_word_sql("substring(element_at(topics, 2), 3, 64)")))
        .withColumn(b, F.expr(H.address_of_word_sql("substring(element_at(topics, 3), 3, 64)")))
    )
    df = wide.with_word_limbs(df, word, f"{v}_limbs")
    return df.withColumn(v, F.expr(wide.canonical_limbs_to_decimal_sql(f"{v}_limbs")))


def canonical_transfers(
    logs: DataFrame,
    rollbacks: DataFrame,
    from_block: int | None = None,
    to_block: int | None = None,
    tokens: list[str] | None = None,
    carry: tuple[str, ...] = ("block_time", "transaction_hash"),
) -> DataFrame:
    """Transfers of the canonical chain, once per log, decoded.

    Row-local filters (topic, validity, range, tokens) run before the
    rollback lookup and the replay de-duplication, so only transfer rows are
    shuffled.  ``carry`` names the log fields kept beyond those the ledgers
    need; replays collapse on a struct of every kept field, which column
    pruning cannot see through, so ledgers pass ``carry=()`` and the scan
    skips the time and hash columns.
    """
    df = valid_two_party(logs)
    if from_block is not None:
        df = df.where(F.col("block_number") >= from_block)
    if to_block is not None:
        df = df.where(F.col("block_number") <= to_block)
    if tokens is not None:
        df = df.where(F.lower("address").isin([t.lower() for t in tokens]))
    cols = [
        "stream_id", "seq", "block_number", "block_hash", *carry,
        "transaction_index", "log_index", "address", "topics", "data",
    ]
    df = once_per_log(drop_void(df.select(*cols), rollbacks))
    return decode_two_party(df)


TRANSFER_COLUMNS = [
    "block_number", "transaction_index", "log_index", "transaction_hash", "block_time",
    "token_address", "from_address", "to_address", "amount",
]
