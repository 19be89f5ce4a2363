"""Returned goods traced to the sale they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import parse_report_date
from profitflow.plans.report import flatten_report


def credit_note_origins(sales_report: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """The latest earlier sale of the same product to the same account, for every credit note line.

    Sales of the day itself count.  Among the sales of one day the greatest
    document id, by code point, is named.  Without an account, a product or a
    readable date, or without an earlier sale, the sale's columns are null.
    ``cfg.kept_years`` says which years' sales can be found.

    Sales and returns are first reduced to one row per account, product and
    day.  The last sale is then carried down the days, so even an account that
    holds a large share of all lines has no more rows to sort than the report
    has days.
    """
    lines = flatten_report(sales_report, cfg).withColumn("day", parse_report_date("sale_date"))
    keys = ["account_number", "product_id"]
    sale = F.when(F.col("doc_type") == "IN", F.col("txn_number"))
    days = lines.where("account_number is not null and product_id is not null and day is not null and doc_type in ('IN', 'CN')")
    days = days.groupBy(*keys, "day").agg(F.max(sale).alias("sale"))
    sold = F.when(F.col("sale").isNotNull(), F.struct(F.col("sale").alias("txn_number"), F.col("day").alias("sold_on")))
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    origins = days.select(*keys, "day", F.last(sold, ignorenulls=True).over(so_far).alias("origin"))
    returned = lines.where(F.col("doc_type") == "CN").join(origins, [*keys, "day"], "left")
    return returned.select(
        "report_file", "line_no", "txn_number", *keys, F.col("day").alias("returned_on"),
        F.col("origin.txn_number").alias("sale_txn_number"), F.col("origin.sold_on").alias("sold_on"),
        F.date_diff("day", "origin.sold_on").alias("days_since_sale"),
    )
