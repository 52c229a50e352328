"""User-written aggregates that shuffle one small state per key and partition, not all rows.

Spark's own Python aggregates gather every value of a group in one place.  An
:class:`Aggregate` is folded inside each partition first; only states are
shuffled, then merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Keys whose states a task holds before it passes them on.
HELD_KEYS = 100_000


@dataclass(frozen=True)
class Aggregate:
    """An aggregate in four steps; ``result_type`` is the SQL type of what ``finish`` returns.

    ``add`` takes a state and one value (null as None), ``merge`` two states in
    any order.  States must be picklable.
    """

    zero: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: str


def aggregate_by(df: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate, name: str) -> DataFrame:
    """``aggregate`` over ``value`` per ``keys``; null keys form a group, a table without rows gives none."""
    n = len(keys)
    key_fields = [df.schema[k] for k in keys]
    states = T.StructType([*key_fields, T.StructField("state", T.BinaryType())])
    result = T.StructType([*key_fields, *T.StructType.fromDDL(f"`{name}` {aggregate.result_type}").fields])
    state_schema, result_schema = to_arrow_schema(states), to_arrow_schema(result)

    def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Any] = {}
        for b in batches:
            for *key, v in zip(*(c.to_pylist() for c in b.columns), strict=True):
                key = tuple(key)
                held[key] = aggregate.add(held[key] if key in held else aggregate.zero(), v)
            if len(held) > HELD_KEYS:
                yield batch([(*k, pickle.dumps(s)) for k, s in held.items()], state_schema)
                held = {}
        yield batch([(*k, pickle.dumps(s)) for k, s in held.items()], state_schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for b in batches:
            done = []
            for *key, raw in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if key == current:
                    state = aggregate.merge(state, pickle.loads(raw))
                else:
                    if current is not None:
                        done.append((*current, aggregate.finish(state)))
                    current, state = key, pickle.loads(raw)
            yield batch(done, result_schema)
        if current is not None:
            yield batch([(*current, aggregate.finish(state))], result_schema)

    partial = df.select(*[F.col(k) for k in keys], F.col(value)).mapInArrow(fold, states)
    dealt = partial.repartition(*keys).sortWithinPartitions(*keys) if n else partial.coalesce(1)
    return dealt.mapInArrow(merge, result)


def integer_mean() -> Aggregate:
    """Mean of non-null whole numbers, its fraction cut off towards zero; null without values."""
    def finish(state: tuple[int, int]) -> int | None:
        total, n = state
        return None if not n else abs(total) // n * (1 if total >= 0 else -1)

    return Aggregate(lambda: (0, 0), lambda s, v: s if v is None else (s[0] + v, s[1] + 1),
                     lambda a, b: (a[0] + b[0], a[1] + b[1]), finish, "bigint")
