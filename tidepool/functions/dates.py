"""Date helpers for scoring periods.

A scoring run covers the days up to ``end``; its history starts one month
before the first scoring day, so that 30-day frames are complete.  With the
period as columns, a filter on a date-partitioned table prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookback_period(end: Column | str, days: int | None = None) -> tuple[Column, Column]:
    """``(history_start, scoring_start)`` for a run ending on ``end``.

    Scoring starts ``days - 1`` days before ``end``, or, without ``days``, one
    month before ``end`` plus one day; history starts one month before the
    scoring start.
    """
    e = F.to_date(F.lit(end)) if isinstance(end, str) else F.to_date(end)
    scoring = F.date_sub(e, days - 1) if days else F.date_add(F.add_months(e, -1), 1)
    return F.add_months(scoring, -1), scoring


def within_lookback(date_col: str, end: Column | str, days: int | None = None) -> Column:
    """True for dates from the history start through ``end`` (for partition pruning)."""
    history, _ = lookback_period(end, days)
    e = F.to_date(F.lit(end)) if isinstance(end, str) else F.to_date(end)
    return F.col(date_col).between(history, e)
