"""Per-key state across micro-batches, with ``applyInPandasWithState``.

Each operator keeps a small, bounded state per key (a running maximum, at
most ``size`` buffered values, or a counter), sorts the key's rows of the
current micro-batch by their sequence column, and emits rows as a
record-at-a-time stream would.  Sequence numbers must rise across batches
(arrival order), which file sources read in arrival order guarantee.

The batch forms of the same answers live in :mod:`tidepool.plans.orders`
and :mod:`tidepool.plans.ad_clicks`; the stream forms here equal them once
the whole input has been read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _frames(pdfs: Iterator[pd.DataFrame], seq: str) -> pd.DataFrame:
    return pd.concat(list(pdfs), ignore_index=True).sort_values(seq)


def running_max_per_row(source: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """For every row, the key's largest non-null ``value`` so far (null while none)."""
    def step(k, pdfs, state: GroupState):
        best = state.get[0] if state.exists else None
        rows = _frames(pdfs, seq)
        out = []
        for s, v in zip(rows[seq], rows[value]):
            if pd.notna(v) and (best is None or v > best):
                best = int(v)
            out.append((int(s), k[0], None if pd.isna(v) else int(v), best))
        state.update((best,))
        yield pd.DataFrame(out, columns=[seq, key, value, "max_so_far"]).astype(
            {"max_so_far": "Int64", value: "Int64"})

    return source.groupBy(key).applyInPandasWithState(
        step, f"{seq} bigint, {key} bigint, {value} int, max_so_far int", "best int", "append",
        GroupStateTimeout.NoTimeout)


def count_windows(source: DataFrame, key: str, seq: str, value: str, size: int = 5) -> DataFrame:
    """Sum of ``value`` over every ``size`` consecutive rows of a key; a partial tail waits."""
    def step(k, pdfs, state: GroupState):
        n, buf_seq, buf_val = (state.get if state.exists else (0, [], []))
        buf_seq, buf_val = list(buf_seq), list(buf_val)
        rows = _frames(pdfs, seq)
        out = []
        for s, v in zip(rows[seq], rows[value]):
            buf_seq.append(int(s))
            buf_val.append(None if pd.isna(v) else int(v))
            if len(buf_seq) == size:
                n += 1
                vals = [x for x in buf_val if x is not None]
                out.append((k[0], n, buf_seq[-1], sum(vals) if vals else None))
                buf_seq, buf_val = [], []
        state.update((n, buf_seq, buf_val))
        yield pd.DataFrame(out, columns=[key, "window_no", "last_seq", "money_sum"]).astype({"money_sum": "Int64"})

    return source.groupBy(key).applyInPandasWithState(
        step, f"{key} bigint, window_no bigint, last_seq bigint, money_sum bigint",
        "n bigint, seqs array<bigint>, vals array<int>", "append", GroupStateTimeout.NoTimeout)


def sliding_count_windows(source: DataFrame, key: str, seq: str, value: str, size: int = 5,
                          slide: int = 3) -> DataFrame:
    """Every ``slide``-th row of a key emits the sum over the key's latest ``size`` rows."""
    def step(k, pdfs, state: GroupState):
        n, last = (state.get if state.exists else (0, []))
        last = list(last)
        rows = _frames(pdfs, seq)
        out = []
        for s, v in zip(rows[seq], rows[value]):
            n += 1
            last = (last + [None if pd.isna(v) else int(v)])[-size:]
            if n % slide == 0:
                vals = [x for x in last if x is not None]
                out.append((k[0], int(s), len(last), sum(vals) if vals else None))
        state.update((n, last))
        yield pd.DataFrame(out, columns=[key, "emit_seq", "rows_in_window", "money_sum"]).astype(
            {"money_sum": "Int64", "rows_in_window": "int32"})

    return source.groupBy(key).applyInPandasWithState(
        step, f"{key} bigint, emit_seq bigint, rows_in_window int, money_sum bigint",
        "n bigint, last array<int>", "append", GroupStateTimeout.NoTimeout)


def count_changelog(source: DataFrame, key: str, seq: str) -> DataFrame:
    """Retract-and-add changes of a running count per key: ``(seq, false, key, old)`` then ``(seq, true, key, new)``."""
    def step(k, pdfs, state: GroupState):
        count = state.get[0] if state.exists else 0
        rows = _frames(pdfs, seq)
        out = []
        for s in rows[seq]:
            if count >= 1:
                out.append((int(s), False, k[0], count))
            count += 1
            out.append((int(s), True, k[0], count))
        state.update((count,))
        yield pd.DataFrame(out, columns=["seq", "is_add", key, "clicks"])

    return source.groupBy(key).applyInPandasWithState(
        step, f"seq bigint, is_add boolean, {key} string, clicks bigint", "n bigint", "append",
        GroupStateTimeout.NoTimeout)
