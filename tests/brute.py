"""Plain-Python versions of the ledger rules, used to check the Spark jobs.

They read the same Parquet tables with pandas and use Python integers, so they
share no decoding or arithmetic with the library.
"""

import os
import re

import pandas as pd

TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
ZERO = "0x" + "0" * 40
HEX64 = re.compile(r"^0x[0-9a-fA-F]{64}$")


def table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def void_mask(df, rollbacks):
    rbs = {}
    for r in rollbacks.itertuples():
        rbs.setdefault(r.stream_id, []).append((r.seq, r.safe_block))
    out = []
    for r in df[["stream_id", "seq", "block_number"]].itertuples():
        out.append(any(s > r.seq and b < r.block_number for s, b in rbs.get(r.stream_id, [])))
    return pd.Series(out, index=df.index)


def canonical(df, rollbacks):
    df = df[~void_mask(df, rollbacks)]
    df = df.sort_values("seq", kind="stable")
    return df.drop_duplicates(["block_number", "block_hash", "log_index"], keep="first")


def transfers(root):
    logs = table(root, "evm_logs")
    rb = table(root, "rollbacks")
    m = logs["topic0"].str.lower() == TRANSFER
    logs = logs[m]
    ok = logs.apply(
        lambda r: len(r.topics) == 3 and all(HEX64.match(t or "") for t in r.topics) and bool(HEX64.match(r.data or "")),
        axis=1,
    )
    logs = canonical(logs[ok], rb)
    out = pd.DataFrame(
        {
            "block_number": logs.block_number,
            "transaction_index": logs.transaction_index,
            "log_index": logs.log_index,
            "token_address": logs.address.str.lower(),
            "from_address": ["0x" + t[1][-40:].lower() for t in logs.topics],
            "to_address": ["0x" + t[2][-40:].lower() for t in logs.topics],
            "amount": [int(d[2:], 16) for d in logs.data],
            "block_time": logs.block_time,
            "transaction_hash": logs.transaction_hash,
        }
    )
    return out.reset_index(drop=True)


def legs(tr):
    rows = []
    for r in tr.itertuples():
        if r.from_address != ZERO:
            rows.append((r.token_address, r.from_address, r.block_number, r.transaction_index, r.log_index, 0, -r.amount))
        if r.to_address != ZERO:
            rows.append((r.token_address, r.to_address, r.block_number, r.transaction_index, r.log_index, 1, r.amount))
    return pd.DataFrame(
        rows, columns=["token_address", "address", "block_number", "transaction_index", "log_index", "leg", "delta"]
    )
