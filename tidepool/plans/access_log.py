"""Web access-log lines: requested URLs of one day, and requests per hour of day.

A line is space-separated; field 3 (counting from 0) is the request time as
``dd/MM/yyyy:HH:mm:ss`` and field 6 the requested URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_FIELD = 3
URL_FIELD = 6
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"


def _fields():
    return F.split(F.col("line"), " ", -1)


def day_urls(lines: DataFrame, day_prefix: str, keep: list[str] | None = None) -> DataFrame:
    """URL of every request whose time field starts with ``day_prefix`` (e.g. ``17/01/2024``)."""
    f = _fields()
    keep = keep or []
    return (lines.where(F.coalesce(f[TIME_FIELD].startswith(day_prefix), F.lit(False)))
            .select(*keep, f[URL_FIELD].alias("url")))


def hits_by_hour(lines: DataFrame) -> DataFrame:
    """Requests per two-digit hour of day across all dates; unparseable times are ignored."""
    ts = F.try_to_timestamp(_fields()[TIME_FIELD], F.lit(LOG_TIME_PATTERN))
    return (lines.select(ts.alias("ts")).where(F.col("ts").isNotNull())
            .groupBy(F.date_format("ts", "HH").alias("hour")).agg(F.count(F.lit(1)).alias("requests")))
