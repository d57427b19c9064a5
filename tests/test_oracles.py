"""Each query with a reference SQL statement equals DuckDB's answer on the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from chainframe.plans import forks, latency, ledger, logs, views
from chainframe.sources.tables import SCHEMAS

CASES = {
    "scan_evm_logs": (logs.scan_evm_logs, logs.SCAN_EVM_LOGS_SQL),
    "resume_from_cursor": (logs.resume_from_cursor, logs.RESUME_FROM_CURSOR_SQL),
    "select_fields": (logs.select_fields, logs.SELECT_FIELDS_SQL),
    "filter_logs": (logs.filter_logs, logs.FILTER_LOGS_SQL),
    "union_log_filters": (logs.union_log_filters, logs.UNION_LOG_FILTERS_SQL),
    "tx_hashes_per_block": (logs.tx_hashes_per_block, logs.TX_HASHES_PER_BLOCK_SQL),
    "transfer_counts": (ledger.transfer_counts, ledger.TRANSFER_COUNTS_SQL),
    "touched_addresses": (ledger.touched_addresses, ledger.TOUCHED_ADDRESSES_SQL),
    "batch_event_counts": (views.batch_event_counts, views.BATCH_EVENT_COUNTS_SQL),
    "finalized_watermark": (forks.finalized_watermark, forks.FINALIZED_WATERMARK_SQL),
    "canonical_blocks": (forks.canonical_blocks, forks.CANONICAL_BLOCKS_SQL),
    "delivery_gaps": (forks.delivery_gaps, forks.DELIVERY_GAPS_SQL),
    "unfinalized_tail": (forks.unfinalized_tail, forks.UNFINALIZED_TAIL_SQL),
    "rollback_rows": (forks.rollback_rows, forks.ROLLBACK_ROWS_SQL),
    "block_arrival_latency": (latency.block_arrival_latency, latency.BLOCK_ARRIVAL_LATENCY_SQL),
    "latest_latency_by_endpoint": (latency.latest_latency_by_endpoint, latency.LATEST_LATENCY_BY_ENDPOINT_SQL),
    "endpoint_report": (latency.endpoint_report, latency.ENDPOINT_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    df = fn(spark, root)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    res = _duck(root).execute(sql)
    names = [d[0] for d in res.description]
    exp = Counter(tuple(_norm(row[names.index(c)]) for c in cols) for row in res.fetchall())
    assert got == exp
