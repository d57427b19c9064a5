"""User code inside the streaming jobs: chainable transforms, keyed folds, custom sinks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sinks
from ..operators.canonical import LOG_IDENTITY, drop_void, once_per_log, void_lookup
from ..operators.transfers import decode_two_party, valid_two_party
from . import feed as FD
from . import jobs as J


def apply_transforms(df: DataFrame, *fns: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Chain user functions over a decoded output (``DataFrame.transform``); each may change the row count."""
    return reduce(lambda acc, fn: acc.transform(fn), fns, df)


# ---------------------------------------------------------------------------
# Keyed fold with state that survives batches, restarts and forks


POSITION = ["block_number", "transaction_index", "log_index"]


def run_fold(
    spark: SparkSession,
    feed: str,
    out: str,
    rows_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    fold: Callable[[dict | None, pd.DataFrame], list[tuple[int, dict]]],
    state_ddl: str,
    max_files_per_trigger: int = 1,
) -> J.Tables:
    """Fold each key's rows in chain order, keeping a state snapshot per key and block.

    ``rows_of(logs)`` selects the rows to fold (with stream_id, seq,
    block_number, block_hash, log_index and ``keys``).  ``fold(state, rows)``
    gets the key's last state (None at first) and its new rows in chain order,
    and returns ``(block_number, state)`` snapshots.  A key changes from the first block on where a batch adds
    a row or voids one: its state is restored from the last snapshot before that block, and its surviving
    rows from there on are folded again, in whatever order they arrived.  So a fork costs its depth, not the
    key's history.
    """
    t = J.Tables(out)
    state_cols = [c.strip().split(" ")[0] for c in state_ddl.split(",")]
    snap_cols = [*keys, "block_number", "deleted", *state_cols]
    snap_schema = ", ".join([f"{k} string" for k in keys]) + f", block_number bigint, deleted boolean, {state_ddl}"

    def apply(key, rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        opening = start.iloc[0]
        state = None if opening["deleted"] else {c: opening[c] for c in state_cols}
        found = dict(fold(state, rows.sort_values(POSITION) if len(rows) > 1 else rows)) if len(rows) else {}
        # The state at the first changed block replaces older snapshots, also when that block has no row left.
        found = {int(opening["from_block"]): state} | found
        columns = {k: [v] * len(found) for k, v in zip(keys, key)} | {"block_number": [int(b) for b in found], "deleted": [st is None for st in found.values()]}
        columns |= {c: [(st or {}).get(c) for st in found.values()] for c in state_cols}
        return pd.DataFrame(columns, columns=snap_cols, dtype=object)  # keeps whole numbers beside missing ones

    def process(logs: DataFrame, rollbacks: DataFrame, batch_id: int) -> None:
        voids = void_lookup(FD.known_rollbacks(spark, feed))
        new = once_per_log(drop_void(rows_of(logs), None, lookup=voids), [*LOG_IDENTITY, "stream_id"])
        new = FD.write_and_read(new, t.rows, batch_id)
        # All earlier batches are recorded by now.
        stored = FD.read_table_or_empty(spark, t.rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in new.schema))
        stored = stored.where(F.col("batch_id") < batch_id).select(*new.columns)
        changed = new.select(*keys, "block_number")
        if not rollbacks.isEmpty():
            changed = changed.unionByName(drop_void(stored, rollbacks, keep_flag=True).where("void").select(*keys, "block_number"))
        changed = changed.groupBy(*keys).agg(F.min("block_number").alias("from_block")).persist()
        rows = drop_void(stored, None, lookup=voids).unionByName(new).join(changed, keys).where("block_number >= from_block").drop("from_block")
        snaps = FD.read_table_or_empty(spark, t.snapshots, snap_schema).where(F.col("batch_id") < batch_id)
        before = snaps.join(changed, keys).where("block_number < from_block").drop("from_block")
        start = changed.join(sinks.latest_by_key(before, keys, ["batch_id", "block_number"]), keys, "left")
        start = start.withColumn("deleted", F.coalesce("deleted", F.lit(True)))
        result = once_per_log(rows).groupBy(*keys).cogroup(start.groupBy(*keys)).applyInPandas(apply, snap_schema)
        FD.write_batch(result, t.snapshots, batch_id)
        changed.unpersist()

    J.follow(spark, feed, t, process, max_files_per_trigger)
    return t


def read_fold(spark: SparkSession, t: J.Tables, keys: list[str]) -> DataFrame:
    """The current state per key: its latest snapshot by batch, then block; deleted keys dropped."""
    snaps = sinks.read_committed(spark.read.parquet(t.snapshots), J._progress(spark, t))
    latest = sinks.latest_by_key(snaps, keys, ["batch_id", "block_number"])
    return latest.where(~F.col("deleted")).drop("deleted", "batch_id")


def _transfer_rows(batch: DataFrame) -> DataFrame:
    return decode_two_party(valid_two_party(batch)).select(
        "stream_id", "seq", "block_number", "block_hash", "transaction_index", "log_index", "token_address", "amount"
    )


def _activity(state: dict | None, rows: pd.DataFrame) -> list[tuple[int, dict]]:
    n = int(state["n_transfers"]) if state else 0
    vol = int(state["volume"]) if state else 0
    out = {}
    for block, amount in zip(rows["block_number"].tolist(), rows["amount"]):
        n += 1
        vol += int(amount)
        out[block] = (n, vol)
    return [(block, {"n_transfers": n, "volume": str(vol), "last_block": block}) for block, (n, vol) in out.items()]


def token_activity_fold(spark: SparkSession, feed: str, out: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Example fold: per token, transfer count, exact volume and last active block, kept across forks."""
    keys = ["token_address"]
    t = run_fold(spark, feed, out, _transfer_rows, keys, _activity,
                 "n_transfers bigint, volume string, last_block bigint", max_files_per_trigger)
    return read_fold(spark, t, keys)


# ---------------------------------------------------------------------------
# Custom sink: user code gets each batch, and each fork first


def transfers_with_fork_markers(spark: SparkSession, feed: str, out: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Example sink: the user's batch callback appends decoded transfers and the fork
    callback appends the rollbacks it is handed; readers apply those rollbacks."""
    tables = J.Tables(out)

    def on_fork(rollbacks: DataFrame, batch_id: int) -> None:
        FD.write_batch(rollbacks, tables.forks, batch_id)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        FD.write_batch(_transfer_rows(batch), tables.rows, batch_id)

    t = J.run_sink(spark, feed, out, on_batch, on_fork, max_files_per_trigger)
    rows = sinks.read_committed(spark.read.parquet(t.rows), J._progress(spark, t))
    forks = FD.read_table_or_empty(spark, t.forks, "stream_id string, seq bigint, safe_block bigint")
    return once_per_log(drop_void(rows, forks.drop("batch_id")))
