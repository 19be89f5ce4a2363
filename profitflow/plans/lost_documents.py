"""Documents that the banded report lost, valued from the flat export.

A document counts as lost when the flat export holds its id and no detail row
of the report does.  Its lines are valued by the rules of the full ledger, so
they can be added to that ledger as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import amount_is_valid, parse_amount, parse_lenient_date, parse_txn_number, recode, txn_number_is_valid
from profitflow.plans.ledger_full import distinct_lines, ledger_from_lines
from profitflow.plans.report import failing_cells, is_detail_row


def lost_lines(sales_report: DataFrame, flat_sales: DataFrame) -> DataFrame:
    """Raw flat lines of the documents that no detail row of the report names."""
    reported = sales_report.where(is_detail_row()).select("txn_number").distinct()
    return flat_sales.join(reported, "txn_number", "left_anti")


def _checks(cfg: LedgerConfig) -> dict[str, Column]:
    return {
        "sale_date": parse_lenient_date("sale_date").isNotNull(),
        "quantity": amount_is_valid("quantity"),
        "sales_amount": amount_is_valid("sales_amount"),
        "sales_returns": amount_is_valid("sales_returns"),
        "txn_number": txn_number_is_valid("txn_number", cfg),
    }


def rejected_lost_lines(lost: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """(export_file, document, field, value) for every cell that keeps a lost line out of the ledger."""
    return failing_cells(lost.withColumn("document", F.col("txn_number")), _checks(cfg), ["export_file", "document"])


def lost_documents_ledger(
    lost: DataFrame, usd_invoices: DataFrame, fx_rates: DataFrame, product_costs: DataFrame, cfg: LedgerConfig = FULL
) -> DataFrame:
    """Full-ledger rows of the accepted lost lines dated in a kept fiscal year.

    A line exported several times counts once.  Invoice totals cover the lost
    lines only, which are all lines of their documents.
    """
    accepted = reduce(Column.__and__, _checks(cfg).values())
    typed = lost.where(accepted).select(
        parse_lenient_date("sale_date").alias("sale_date"),
        parse_txn_number("txn_number", cfg).alias("txn_number"),
        recode("location", cfg.sales_location_aliases).alias("location"),
        "salesperson",
        *[parse_amount(c).alias(c) for c in ("quantity", "sales_amount", "sales_returns")],
        F.col("customer_number").alias("account_number"),
        F.col("customer_name").alias("account_name"),
        "product_name",
        "product_id",
    )
    dated = typed.where(F.year("sale_date").isin([int(y) for y in cfg.kept_years]))
    return ledger_from_lines(distinct_lines(dated), usd_invoices, fx_rates, product_costs, cfg)
