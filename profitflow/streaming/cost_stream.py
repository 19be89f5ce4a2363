"""The product cost master applied as a stream of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profitflow.streaming.running import run_available
from profitflow.streaming.versioned import latest_rows, read_batches, write_batch

COST_SCHEMA = "product_id string, real_cost double, line_no bigint"


def read_cost_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    return spark.readStream.schema(COST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def current_cost_updates(stream: DataFrame) -> DataFrame:
    """Current cost and version count per product, from cost rows in any grouping.

    Rows already applied (same ``line_no``) are dropped by the state store, so
    replays change nothing; the latest line wins even with a blank cost.
    """
    fresh = stream.dropDuplicates(["line_no"])
    return fresh.groupBy("product_id").agg(
        F.max_by("real_cost", "line_no").alias("real_cost"), F.count(F.lit(1)).alias("versions")
    )


def upsert_costs(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge each batch's changed products into the current-cost table."""
    updates = current_cost_updates(stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    run_available(writer, stream.sparkSession)


def current_costs(spark: SparkSession, table: str) -> DataFrame:
    schema = StructType().add("product_id", "string").add("real_cost", "double").add("versions", "long")
    return latest_rows(read_batches(spark, table, schema), "product_id").select("product_id", "real_cost", "versions")
