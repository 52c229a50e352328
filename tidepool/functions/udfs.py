"""User functions callable from SQL.

Built-in expressions are the fast path; these exist for callers who need a
function of their own in SQL.  ``split_words`` is a table function (zero or
more rows per input row); it runs in Python, one row at a time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf


@udtf(returnType="position: int, word: string")
class SplitWords:
    """Words of a text split on single spaces after dropping trailing spaces (empty words kept)."""

    def eval(self, text: str):
        if text is None or (text != "" and text.strip(" ") == ""):
            return
        for i, w in enumerate(text.rstrip(" ").split(" "), start=1):
            yield i, w


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    """Register :class:`SplitWords` for use as ``LATERAL split_words(col)`` in SQL."""
    spark.udtf.register(name, SplitWords)
