"""Restate the profit of a stored ledger after new costs have arrived.

The stored ledger keeps the rows of each product by run: a run writes the lines
of the products whose cost changed, and readers take a product's rows from the
latest run that wrote them.  All other lines stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import is_labour, sum0
from profitflow.plans.ledger_full import LEDGER_FULL_COLUMNS, LEDGER_FULL_SCHEMA, line_gross_profit
from profitflow.plans.summaries import missing_costs_full
from profitflow.sources import write_csv
from profitflow.streaming.versioned import BATCH_COL, latest_rows, new_folder, read_batches, write_batch


def cost_changes(product_costs: DataFrame, delivered_after: float, cfg: LedgerConfig = FULL) -> DataFrame:
    """(product_id, old_cost, new_cost) of products whose current cost the later rows change.

    Rows with a ``line_no`` above ``delivered_after`` are the new delivery.  A
    blank new cost takes the old one away.  Labour always costs 0 and never changes.
    """
    row = F.struct("line_no", "real_cost")
    costs = product_costs.where(~is_labour("product_id", cfg)).groupBy("product_id").agg(
        F.max(F.when(F.col("line_no") <= delivered_after, row)).alias("old"), F.max(row).alias("new")
    )
    changes = costs.select("product_id", F.col("old.real_cost").alias("old_cost"), F.col("new.real_cost").alias("new_cost"))
    return changes.where(~F.col("old_cost").eqNullSafe(F.col("new_cost")))


def stored_ledger(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The ledger in ``table``, or the one before run ``before``."""
    return latest_rows(read_batches(spark, f"{table}/ledger", LEDGER_FULL_SCHEMA, before), "product_id").select(*LEDGER_FULL_COLUMNS)


def store_ledger(ledger: DataFrame, table: str) -> None:
    """Write a full ledger as run 0 of ``table``."""
    write_batch(ledger, f"{table}/ledger", 0)


def restate_costs(spark: SparkSession, table: str, changes: DataFrame, run_id: int, cfg: LedgerConfig = FULL) -> DataFrame:
    """Apply ``changes`` to the ledger in ``table`` as run ``run_id`` and report what changed per product.

    Writes the lines of the changed products and a new missing-cost file.
    Running it again under the same id gives the same ledger and report.  Lines
    without a product are restated too, but only named products are reported.
    """
    changed = changes.withColumnRenamed("product_id", "_changed")
    booked = stored_ledger(spark, table, before=run_id)
    lines = booked.join(changed, booked["product_id"].eqNullSafe(changed["_changed"]))
    restated = lines.withColumn("real_cost", F.col("new_cost")).withColumn("gross_profit", line_gross_profit(cfg))
    write_batch(restated.select(*LEDGER_FULL_COLUMNS), f"{table}/ledger", run_id)
    write_csv(missing_costs_full(stored_ledger(spark, table)), new_folder(table, "missing_costs_full"), single_file=True)

    after = read_batches(spark, f"{table}/ledger", LEDGER_FULL_SCHEMA).where(F.col(BATCH_COL) == run_id)
    profits = lines.select("product_id", F.col("gross_profit").alias("before")).unionByName(
        after.select("product_id", F.lit(1).alias("line"), F.col("gross_profit").alias("after")), allowMissingColumns=True
    )
    products = profits.groupBy("product_id").agg(
        F.count("line").alias("lines"), sum0("before").alias("profit_before"), sum0("after").alias("profit_after")
    )
    return products.join(changes, "product_id").select("product_id", "old_cost", "new_cost", "lines", "profit_before", "profit_after")
