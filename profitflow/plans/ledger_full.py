"""The full-profile profit ledger, built from the banded sales report.

Plan, in the order the rules apply:

* flatten the report (customer and product carried down) and quarantine the
  kept rows that strict parsing rejects;
* parse, recode and de-duplicate the lines (one ``distinct``: the lookups are
  made unique per key first, so the joins cannot create new duplicates);
* attach the day's rates (a day with two rates gives two lines), the first USD
  register row per invoice number and the current product cost;
* convert to USD, share a USD invoice across its lines by their local amounts,
  apply credit notes and labour, drop zero-quantity lines and add VAT.

Invoice totals are added to the register rows, which are then joined to the
lines once; both uses of the lines share one flattening and de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import default_currency, is_credit_note, is_labour, sum0
from profitflow.plans.lookups import current_product_costs, fx_rates_clean, usd_register_clean
from profitflow.plans.report import accepted_report_lines
from profitflow.plans.sqltext import load_sql

LINE_COLUMNS = [
    "sale_date",
    "txn_number",
    "location",
    "salesperson",
    "quantity",
    "sales_amount",
    "sales_returns",
    "account_number",
    "account_name",
    "product_name",
    "product_id",
]
LEDGER_FULL_COLUMNS = [
    *LINE_COLUMNS,
    "usd_amount",
    "currency",
    "fx_rate",
    "real_cost",
    "income",
    "line_income",
    "gross_profit",
    "vat",
]

LEDGER_FULL_SCHEMA = (
    "sale_date date, txn_number bigint, location string, salesperson string, quantity double, "
    "sales_amount double, sales_returns double, account_number string, account_name string, "
    "product_name string, product_id string, usd_amount double, currency string, fx_rate double, "
    "real_cost double, income double, line_income double, gross_profit double, vat double"
)


def full_lines(report: DataFrame, cfg: LedgerConfig = FULL, by_file: bool = False) -> DataFrame:
    """Distinct accepted report lines with typed fields, and whether the ledger keeps them.

    ``_kept`` is false for lines with a zero or blank quantity, which still
    count in their invoice's total.  It is an aggregate of the de-duplication,
    so a filter on it stays above that step and every use of the lines shares
    one evaluation.  With ``by_file`` the report file is part of each line, so
    lines are only merged within a file (the ledger of each file on its own).
    """
    return distinct_lines(accepted_report_lines(report, cfg).where(F.col("txn_number").isNotNull()), by_file)


def distinct_lines(lines: DataFrame, by_file: bool = False) -> DataFrame:
    """Typed sales lines, equal ones merged, with the ``_kept`` flag that the ledger needs."""
    cols = (["report_file"] if by_file else []) + LINE_COLUMNS
    return lines.groupBy(*cols).agg(F.max(F.coalesce("quantity", F.lit(0.0)) != 0).alias("_kept"))


def line_gross_profit(cfg: LedgerConfig = FULL) -> Column:
    """Gross profit of a ledger line from its income and cost; credit notes have none."""
    credit = is_credit_note("txn_number", cfg) if cfg.credit_notes else F.lit(False)
    return F.when(credit, F.lit(0.0)).otherwise(F.col("line_income") - F.col("real_cost"))


def with_rates(lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Lines with the rates of their day; a day with two rates gives two lines."""
    # One rate row per calendar day at most a few: a fixed-size table.
    rates = F.broadcast(fx_rates_clean(fx_rates).select(F.col("rate_date").alias("_rate_date"), "fx_rate"))
    return lines.join(rates, lines["sale_date"].eqNullSafe(rates["_rate_date"]), "left").drop("_rate_date")


def usd_invoice_totals(lines: DataFrame, usd_invoices: DataFrame, keys: list[str], cfg: LedgerConfig = FULL) -> DataFrame:
    """Register amount and local total of every USD invoice that has a line in the ledger."""
    totals = lines.groupBy(*keys).agg(sum0("sales_amount").alias("_total"), F.max("_kept").alias("_any_kept"))
    register = usd_register_clean(usd_invoices, cfg).select(
        F.col("inv_num").alias("txn_number"), "usd_amount", F.col("currency").alias("_register_currency")
    )
    return totals.where("_any_kept").drop("_any_kept").join(register, "txn_number")


def ledger_full(
    sales_report: DataFrame,
    usd_invoices: DataFrame,
    fx_rates: DataFrame,
    product_costs: DataFrame,
    cfg: LedgerConfig = FULL,
    by_file: bool = False,
) -> DataFrame:
    """One row per distinct sales line with income, gross profit and VAT (USD)."""
    return ledger_from_lines(full_lines(sales_report, cfg, by_file), usd_invoices, fx_rates, product_costs, cfg, by_file)


def ledger_from_lines(
    lines: DataFrame,
    usd_invoices: DataFrame,
    fx_rates: DataFrame,
    product_costs: DataFrame,
    cfg: LedgerConfig = FULL,
    by_file: bool = False,
) -> DataFrame:
    """The full ledger of typed lines, wherever they come from (see ``distinct_lines``)."""
    keys = (["report_file"] if by_file else []) + ["txn_number"]
    lines = with_rates(lines, fx_rates)
    invoices = usd_invoice_totals(lines, usd_invoices, keys, cfg)
    costs = current_product_costs(product_costs).select(F.col("product_id").alias("_cost_id"), "real_cost")
    enriched = lines.where("_kept").join(invoices, keys, "left")
    # A line without a product takes the cost of the row without a product, if there is one.
    enriched = (
        enriched.join(costs, enriched["product_id"].eqNullSafe(costs["_cost_id"]), "left").drop("_cost_id")
        .withColumn("currency", default_currency("_register_currency", cfg))
        .withColumn("quantity", F.coalesce("quantity", F.lit(0.0)))
    )

    k = F.lit(cfg.vat_factor)
    usd = F.col("currency") == cfg.usd
    credit = is_credit_note("txn_number", cfg) if cfg.credit_notes else F.lit(False)
    income = F.when(usd, F.col("usd_amount") / k).otherwise(F.try_divide("sales_amount", "fx_rate"))
    share = F.when(usd, F.try_divide("sales_amount", "_total") * F.col("income")).otherwise(F.col("income"))
    line_income = F.when(credit, -F.try_divide("sales_returns", "fx_rate")).otherwise(share)
    real_cost = F.when(is_labour("product_id", cfg), F.lit(0.0)).otherwise(F.col("real_cost"))
    vat_base = F.when(usd, F.col("line_income")).otherwise(F.col("sales_amount"))
    cols = (["report_file"] if by_file else []) + LEDGER_FULL_COLUMNS
    return (
        enriched.withColumn("income", income)
        .withColumns({"line_income": line_income, "real_cost": real_cost})
        .withColumns({"gross_profit": line_gross_profit(cfg), "vat": vat_base * k - vat_base})
        .select(*cols)
    )


def invoice_totals(sales_report: DataFrame, fx_rates: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Local sales amount and line count per transaction number.

    Counted over the distinct lines before the quantity filter, so zero- and
    blank-quantity lines take part, as in the USD share-out.  The register and
    the costs hold one row per key and cannot change a total, so neither is read.
    """
    return with_rates(full_lines(sales_report, cfg), fx_rates).groupBy("txn_number").agg(
        sum0("sales_amount").alias("invoice_total"), F.count(F.lit(1)).alias("lines")
    )


def _invoice_totals_sql() -> str:
    text = load_sql("ledger_full")
    head = text[: text.index("lf_totals AS (")].rstrip().rstrip(",")
    return head + """
SELECT txn_number,
    coalesce(CAST(sum(CAST(floor(sales_amount * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS invoice_total,
    count(*) AS lines
FROM lf_income WHERE txn_number IS NOT NULL GROUP BY txn_number
"""


# Invoice totals in plain SQL: the ledger statement cut before its share-out.
INVOICE_TOTALS_SQL = _invoice_totals_sql()
