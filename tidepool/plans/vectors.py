"""Columns that hold lists, flattened to one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import read_table


def flatten_values(df: DataFrame, column: str, position: str = "position", value: str = "value") -> DataFrame:
    """One row per item of ``column``, with its place in the list from 0; other columns are repeated.

    An array gives its elements, null ones included; a null or empty list gives
    no row.  A VARIANT column (see ``parse_json``) may hold a list in one row
    and a single value in the next: a single value, JSON's ``null`` and objects
    too, gives one row, and values stay VARIANT.
    """
    items = F.col(column)
    if isinstance(df.schema[column].dataType, T.VariantType):
        items = F.coalesce(F.try_variant_get(items, "$", "array<variant>"), F.when(items.isNotNull(), F.array(items)))
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, F.posexplode(items).alias(position, value))


def embedding_values_query(spark: SparkSession, base: str) -> DataFrame:
    """Every element of every embedding with its position."""
    return flatten_values(read_table(spark, base, "embeddings").select("vec_id", "embedding"), "embedding")


EMBEDDING_VALUES_SQL = """
SELECT vec_id, CAST(i - 1 AS INTEGER) AS position, embedding[i] AS value
FROM (SELECT vec_id, embedding, unnest(range(1, len(embedding) + 1)) AS i FROM embeddings)
"""
