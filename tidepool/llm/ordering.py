"""Tables written by one step and read by the next, and positions in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.positions import with_position


def stored(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path`` and read back, so that later steps don't repeat its work."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def numbered(rows: DataFrame, key: str, order: Sequence[str], path: str) -> DataFrame:
    """``rows`` with ``place``, which rises in ``order`` over the table, and ``slot``, the position from 0 among rows of a ``key``.

    Rows of a key must be neighbours in ``order``.  The table is sorted in
    ranges, so a key with most of the rows is spread over many tasks.  ``key``
    must not be null.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), path)
    # The upper bits of a place name its partition.
    found = with_position(placed, [key], ["place"], F.shiftright("place", 33), "slot")
    return found.withColumn("slot", F.col("slot") - 1)
