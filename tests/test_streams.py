"""How streams keep their state."""

import os
import tempfile

from pyspark.sql import functions as F

from profitflow.streaming import cost_stream


def test_state_has_no_more_partitions_than_cores(spark):
    work = tempfile.mkdtemp(prefix="state-")
    # Made-up cost rows; two versions of each product.
    costs = spark.range(1, 41).select((F.col("id") % 20).cast("string").alias("product_id"), F.col("id").cast("double").alias("real_cost"), F.col("id").alias("line_no"))
    costs.coalesce(1).write.parquet(f"{work}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        cost_stream.upsert_costs(cost_stream.read_cost_stream(spark, f"{work}/landing"), f"{work}/table", f"{work}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in os.listdir(f"{work}/checkpoint/state/0") if p.isdigit()]
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism
    got = {r.product_id: (r.real_cost, r.versions) for r in cost_stream.current_costs(spark, f"{work}/table").collect()}
    assert got == {str(i % 20): (20.0 + i, 2) for i in range(1, 21)}
