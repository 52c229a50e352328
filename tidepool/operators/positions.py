"""Skew-safe positions and running aggregates.

A plain ``row_number().over(Window.partitionBy(key).orderBy(seq))`` sends all
rows of one key through one task.  When one user, card or ad holds a large
share of the rows that task becomes the whole job.  The helpers here split the
ordered rows of every key into *buckets* of the ordering value (for example
``arrival_seq div 4096`` or the hour of a timestamp):

1. count (or pre-aggregate) rows per ``(key, bucket)`` - a partial/final
   hash aggregation, so a hot key costs no more than any other;
2. turn those small per-bucket totals into per-bucket offsets with a window
   over the *aggregated* table (one row per bucket, not per event);
3. number rows inside each ``(key, bucket)`` group, whose size the bucket
   width bounds, and add the offset.

The result is exact and needs no collect, no global window and no checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
                  name: str = "pos") -> DataFrame:
    """Add a 1-based position of each row inside its key, in ``order``.

    ``bucket`` must be monotone in ``order`` (a coarser version of the
    ordering value).  ``keys`` may be empty for a global position.
    """
    keys = list(keys)
    b = df.withColumn("_bkt", bucket)
    counts = b.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bkt", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_bkt").orderBy(*_cols(order))))
    return (local.join(offsets, on=[*keys, "_bkt"], how="inner")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_bkt", "_off", "_local"))


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
                     value: str, name: str, inclusive: bool = True) -> DataFrame:
    """Add the running maximum of ``value`` per key up to each row.

    With ``inclusive`` the row itself counts, otherwise only earlier rows.
    Nulls are ignored; the result is null while every counted value is null.
    """
    keys = list(keys)
    b = df.withColumn("_bkt", bucket)
    per_bucket = b.groupBy(*keys, "_bkt").agg(F.max(value).alias("_bmax"))
    prior = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_bkt", F.max("_bmax").over(prior).alias("_carry"))
    inside = Window.partitionBy(*keys, "_bkt").orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = b.withColumn("_lmax", F.max(value).over(inside))
    return (local.join(carried, on=[*keys, "_bkt"], how="inner")
            .withColumn(name, F.greatest(F.col("_carry"), F.col("_lmax")))
            .drop("_bkt", "_carry", "_lmax"))


def seq_bucket(col: str, width: int = 1 << 16) -> Column:
    """Bucket of a unique integer sequence: at most ``width`` rows per bucket."""
    return F.floor(F.col(col) / F.lit(width))


def time_bucket(col: str, seconds: int = 3600) -> Column:
    """Bucket of a timestamp: whole ``seconds``-wide slices of epoch time."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000))
