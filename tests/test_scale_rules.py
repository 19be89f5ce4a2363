"""Results that must not depend on size: long chains, large amounts, many range partitions."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from profitflow.functions import exact_sum
from profitflow.operators.components import connected_components
from profitflow.operators.ranking import global_rank, number_within


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 500).select("id", (F.col("id") - 1).alias("before"))
    pair = spark.createDataFrame([(9001, 9000), (9001, 9001), (None, 3)], "id bigint, before bigint")
    got = {r.node: r.component for r in connected_components(chain.unionByName(pair), "id", "before").collect()}
    assert got == {**dict.fromkeys(range(500), 0), 9000: 9000, 9001: 9000}


def test_sums_beyond_a_bigint_of_units(spark):
    amounts = spark.createDataFrame([(2e13,), (1.0,), (-0.0000005,), (None,)], "v double")
    assert amounts.agg(exact_sum("v")).first()[0] == 2e13 + 1


def test_ranks_over_a_million_rows_with_an_extra_column(spark):
    n = 1_000_000
    rows = spark.range(n).select(
        (F.col("id") * 7919 % n).alias("line"), (F.col("id") % 3).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("extra")
    )
    ranked = global_rank(rows, [F.col("line")], partitions=8)
    assert ranked.where(F.col("rank") != F.col("line") + 1).count() == 0
    assert ranked.count() == n
    numbered = number_within(rows, "key", "line", partitions=8)
    w = Window.partitionBy("key").orderBy("line")
    want = rows.select("line", F.row_number().over(w).alias("want"), F.lead("line").over(w).alias("want_next"))
    both = numbered.join(want, "line")
    assert both.count() == n
    assert both.where((F.col("position") != F.col("want")) | ~F.col("next_value").eqNullSafe(F.col("want_next"))).count() == 0


def test_a_run_without_its_marker_is_not_current(spark, scratch_dir):
    from profitflow.runs import finish_run, latest_run, new_run_folder

    first, second = new_run_folder(scratch_dir), new_run_folder(scratch_dir)
    for folder in (first, second):
        spark.range(1).write.parquet(f"{folder}/ledger")
    assert latest_run(spark, scratch_dir) is None
    finish_run(spark, first)
    assert os.path.basename(latest_run(spark, scratch_dir)) == os.path.basename(first)
