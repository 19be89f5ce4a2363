"""Keyed de-duplication in source order, and the repeated-row audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    # row_number() == 1 lets Catalyst plan a WindowGroupLimit: each task keeps
    # only its best row per key before the shuffle.
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order_by`` order.  Null keys form one group."""
    return _first_per_key(df, keys, [F.col(c).asc_nulls_first() for c in order_by])


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the last in ``order_by`` order, whatever its values."""
    return _first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in order_by])


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """For every group of n rows equal in ``columns`` (nulls equal), n - 1 copies.

    Rows are counted with a map-side partial aggregate, so a group of copies
    that holds a large share of the input is reduced before it is shuffled.
    """
    cols = list(columns or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")
