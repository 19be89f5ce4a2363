"""Global rank and running total without gathering the rows in one task.

A window with an ORDER BY but no PARTITION BY moves every row to one
partition.  Here the rows are range-partitioned on the ordering instead;
each range partition numbers and sums its own rows, and a table of one row
per partition supplies the count and sum of all partitions before it.

Range bounds are drawn from a sample each time a plan runs, so the partitioned
rows are written with ``checkpoint`` first: numbering and offsets then read the
same partitions, whatever columns either needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitflow.functions.columns import SUM_SCALE, money_units


def units_to_money(c: Column | str, scale: int = SUM_SCALE) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double") / (10**scale)


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    value: str | None = None,
    rank_col: str = "rank",
    before_col: str = "before",
    partitions: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and, with ``value``,
    the exact sum of ``value`` over all rows ahead of it (and, with
    ``total_col``, over all rows).

    ``order`` must be a total order (end it with a unique key) so that the
    result is deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    if value is not None:
        ranged = ranged.withColumn("_units", F.coalesce(money_units(value), F.lit(0).cast("decimal(38,0)")))
    else:
        ranged = ranged.withColumn("_units", F.lit(0).cast("decimal(38,0)"))
    w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_cum", F.sum("_units").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    parts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum("_units").alias("_s"))
    # One row per partition: a table whose size is the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0).cast("decimal(38,0)")).alias("_s_before"),
        F.sum("_s").over(everything).alias("_s_total"),
    )
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(rank_col, (F.col("_n_before") + F.col("_pos")).cast("bigint"))
    if value is not None:
        out = out.withColumn(before_col, units_to_money(F.col("_s_before") + F.col("_cum") - F.col("_units")))
        if total_col:
            out = out.withColumn(total_col, units_to_money("_s_total"))
    return out.drop("_part", "_units", "_pos", "_cum", "_n_before", "_s_before", "_s_total")


def number_within(
    df: DataFrame,
    key: str,
    order_col: str,
    position_col: str = "position",
    next_col: str = "next_value",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows within each ``key`` by ``order_col`` (1-based) and add the next row's ``order_col``.

    Rows are range-partitioned on (key, order), so a key with very many rows
    spans several tasks.  Each task numbers its own rows; a table with one row
    per (key, partition) carries the counts and first values across partition
    boundaries.  ``order_col`` must be unique within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, order_col).withColumn("_part", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_part", key).orderBy(order_col)
    local = ranged.withColumn("_pos", F.row_number().over(w)).withColumn("_next", F.lead(order_col).over(w))
    segments = local.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first"))
    # One row per (key, partition) the key spans: at most the partition count per key.
    by_key = Window.partitionBy(key).orderBy("_part")
    offsets = segments.select(
        key,
        "_part",
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_key).alias("_next_first"),
    )
    offsets = offsets.withColumnRenamed(key, "_key").withColumnRenamed("_part", "_in")
    out = local.join(offsets, (F.col("_part") == F.col("_in")) & F.col(key).eqNullSafe(F.col("_key")))
    return out.select(
        *[c for c in df.columns],
        (F.col("_before") + F.col("_pos")).cast("int").alias(position_col),
        F.coalesce(F.col("_next"), F.col("_next_first")).alias(next_col),
    )
