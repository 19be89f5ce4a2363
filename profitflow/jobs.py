"""Ready-to-run jobs: each reads the raw tables of one folder and returns a DataFrame.

Every function takes ``(spark, base)``, where ``base`` is a folder holding the
parquet tables ``sales_report``, ``flat_sales``, ``usd_invoices``,
``fx_rates`` and ``product_costs``.  Nothing runs until the returned
DataFrame is acted on, except for jobs that first need a figure of their
input, such as the iterative clustering and the demand forecast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from profitflow.config import BASIC, FULL
from profitflow.plans import (
    analytics,
    audits,
    closing,
    customers,
    demand,
    invoice_audit,
    lookups,
    movements,
    purchases,
    report,
    report_checks,
    returns,
    summaries,
    timeseries,
)
from profitflow.plans import ledger_basic as lb
from profitflow.plans import ledger_full as lf
from profitflow.session import checkpoint_dir, prepare_session
from profitflow.sources import load_inputs as _load_inputs
from profitflow.sources import read_table as _read_table
from profitflow.streaming import cost_restatement, file_upsert
from profitflow.streaming.versioned import new_folder


def load_inputs(spark: SparkSession, base: str, names: tuple[str, ...]):
    """The named raw tables of ``base``, on a session prepared for the jobs."""
    return _load_inputs(prepare_session(spark), base, names)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table of ``base``, on a session prepared for the jobs."""
    return _read_table(prepare_session(spark), base, name)


def full_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The full-profile ledger of the folder's report and lookups."""
    i = load_inputs(spark, base, ("sales_report", "usd_invoices", "fx_rates", "product_costs"))
    return lf.ledger_full(i.sales_report, i.usd_invoices, i.fx_rates, i.product_costs, FULL)


def basic_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The basic-profile ledger of the folder's flat export and lookups."""
    i = load_inputs(spark, base, ("flat_sales", "usd_invoices", "fx_rates", "product_costs"))
    return lb.ledger_basic(i.flat_sales, i.usd_invoices, i.fx_rates, i.product_costs, BASIC)


# -- inputs and lookups ------------------------------------------------------

def flatten_report(spark: SparkSession, base: str) -> DataFrame:
    return report.flatten_report(read_table(spark, base, "sales_report"), FULL)


def sales_report_validation(spark: SparkSession, base: str) -> DataFrame:
    return report.sales_report_validation(read_table(spark, base, "sales_report"), FULL)


def usd_register_clean(spark: SparkSession, base: str) -> DataFrame:
    return lookups.usd_register_clean(read_table(spark, base, "usd_invoices"), FULL)


def fx_rates_clean(spark: SparkSession, base: str) -> DataFrame:
    return lookups.fx_rates_clean(read_table(spark, base, "fx_rates"))


def current_product_costs(spark: SparkSession, base: str) -> DataFrame:
    return lookups.current_product_costs(read_table(spark, base, "product_costs"))


def product_cost_history(spark: SparkSession, base: str) -> DataFrame:
    return audits.product_cost_history(read_table(spark, base, "product_costs"))


def flat_sales_clean(spark: SparkSession, base: str) -> DataFrame:
    return lb.flat_sales_clean(read_table(spark, base, "flat_sales"), BASIC)


def invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    i = load_inputs(spark, base, ("sales_report", "fx_rates"))
    return lf.invoice_totals(i.sales_report, i.fx_rates, FULL)


# -- full-ledger reports -------------------------------------------------------

def total_income(spark: SparkSession, base: str) -> DataFrame:
    return summaries.total_income(full_ledger(spark, base))


def total_gross_profit(spark: SparkSession, base: str) -> DataFrame:
    return summaries.total_gross_profit(full_ledger(spark, base))


def income_by_currency_full(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_by_currency_full(full_ledger(spark, base))


def income_by_location_full(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_by_location_full(full_ledger(spark, base))


def income_by_salesperson(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_by_salesperson(full_ledger(spark, base))


def profit_by_location(spark: SparkSession, base: str) -> DataFrame:
    return summaries.profit_by_location(full_ledger(spark, base))


def lines_by_location(spark: SparkSession, base: str) -> DataFrame:
    return summaries.lines_by_location(full_ledger(spark, base))


def income_by_day(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_by_day(full_ledger(spark, base))


def ledger_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return summaries.ledger_duplicate_rows(full_ledger(spark, base))


def lines_without_cost(spark: SparkSession, base: str) -> DataFrame:
    return summaries.lines_without_cost(full_ledger(spark, base))


def missing_costs_full(spark: SparkSession, base: str) -> DataFrame:
    return summaries.missing_costs_full(full_ledger(spark, base))


def vat_by_currency(spark: SparkSession, base: str) -> DataFrame:
    return summaries.vat_by_currency(full_ledger(spark, base))


def credit_note_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.credit_note_summary(full_ledger(spark, base), FULL)


def income_by_month_location(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_by_month_location(full_ledger(spark, base))


def income_rollup_location_currency(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_rollup_location_currency(full_ledger(spark, base))


def income_pivot_location_month(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_pivot_location_month(full_ledger(spark, base), 2020)


def income_share_by_location(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_share_by_location(full_ledger(spark, base))


def labour_income_share(spark: SparkSession, base: str) -> DataFrame:
    return summaries.labour_income_share(full_ledger(spark, base), FULL)


def usd_share_by_location(spark: SparkSession, base: str) -> DataFrame:
    return summaries.usd_share_by_location(full_ledger(spark, base), FULL)


def salesperson_credit_rate(spark: SparkSession, base: str) -> DataFrame:
    return summaries.salesperson_credit_rate(full_ledger(spark, base), FULL)


def product_margin(spark: SparkSession, base: str) -> DataFrame:
    return summaries.product_margin(full_ledger(spark, base))


def top_customers_by_income(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_customers_by_income(full_ledger(spark, base), 20)


def top_products_by_profit(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_products_by_profit(full_ledger(spark, base), 20)


def top_salespeople_by_month(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_salespeople_by_month(full_ledger(spark, base), 3)


def customer_abc_class(spark: SparkSession, base: str) -> DataFrame:
    return summaries.customer_abc_class(full_ledger(spark, base))


def usd_invoice_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return summaries.usd_invoice_reconciliation(full_ledger(spark, base), FULL)


def register_unmatched(spark: SparkSession, base: str) -> DataFrame:
    register = lookups.usd_register_clean(read_table(spark, base, "usd_invoices"), FULL)
    return audits.register_unmatched(register, full_ledger(spark, base))


def sales_days_without_rate(spark: SparkSession, base: str) -> DataFrame:
    return audits.sales_days_without_rate(full_ledger(spark, base), read_table(spark, base, "fx_rates"), FULL)


def customer_purchase_span(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_purchase_span(full_ledger(spark, base), FULL)


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_cohort_retention(full_ledger(spark, base), FULL)


def customer_monthly_income_change(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_monthly_income_change(full_ledger(spark, base))


def daily_income_running_total(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.daily_income_running_total(full_ledger(spark, base))


def income_7day_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.income_7day_moving_average(full_ledger(spark, base))


def daily_income_change(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.daily_income_change(full_ledger(spark, base))


def approx_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_customers_by_month(full_ledger(spark, base))


def approx_line_income_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_line_income_quantiles(full_ledger(spark, base))


def heavy_hitter_products(spark: SparkSession, base: str) -> DataFrame:
    return analytics.heavy_hitter_products(full_ledger(spark, base))


def product_pairs_on_invoices(spark: SparkSession, base: str) -> DataFrame:
    return analytics.product_pairs_on_invoices(full_ledger(spark, base), 3, FULL)


# -- basic-ledger reports ------------------------------------------------------

def income_by_currency_basic(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_by_currency_basic(basic_ledger(spark, base), BASIC)


def income_by_location_basic(spark: SparkSession, base: str) -> DataFrame:
    return summaries.income_by_location_basic(basic_ledger(spark, base))


def transactions_by_currency(spark: SparkSession, base: str) -> DataFrame:
    return summaries.transactions_by_currency(basic_ledger(spark, base))


def missing_costs_basic(spark: SparkSession, base: str) -> DataFrame:
    return summaries.missing_costs_basic(basic_ledger(spark, base), BASIC)


def approx_transactions_by_currency(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_transactions_by_currency(basic_ledger(spark, base))


# -- audits of the raw inputs ------------------------------------------------------

def flat_sales_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return audits.flat_sales_duplicate_rows(read_table(spark, base, "flat_sales"))


def flat_sales_validation(spark: SparkSession, base: str) -> DataFrame:
    return audits.flat_sales_validation(read_table(spark, base, "flat_sales"), BASIC)


def rate_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return audits.rate_conflicts(read_table(spark, base, "fx_rates"))


def register_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return audits.register_conflicts(read_table(spark, base, "usd_invoices"))


def cost_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return audits.cost_conflicts(read_table(spark, base, "product_costs"))


def transaction_number_map(spark: SparkSession, base: str) -> DataFrame:
    return audits.transaction_number_map(
        read_table(spark, base, "sales_report"), read_table(spark, base, "flat_sales"), FULL
    )


def transaction_number_collisions(spark: SparkSession, base: str) -> DataFrame:
    return audits.transaction_number_collisions(transaction_number_map(spark, base))


def rates_asof_daily(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.rates_asof_daily(read_table(spark, base, "fx_rates"))


def fx_rate_jumps(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.fx_rate_jumps(read_table(spark, base, "fx_rates"))


def customer_total_check(spark: SparkSession, base: str) -> DataFrame:
    return report_checks.customer_total_check(read_table(spark, base, "sales_report"), FULL)


def report_orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    return report_checks.report_orphan_rows(read_table(spark, base, "sales_report"), FULL)


def late_postings(spark: SparkSession, base: str) -> DataFrame:
    return report_checks.late_postings(read_table(spark, base, "sales_report"), 2020)


def quantity_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return report_checks.quantity_anomalies(read_table(spark, base, "sales_report"), FULL)


def report_file_profile(spark: SparkSession, base: str) -> DataFrame:
    return report_checks.report_file_profile(read_table(spark, base, "sales_report"), FULL)


def export_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return report_checks.export_reconciliation(
        read_table(spark, base, "sales_report"), read_table(spark, base, "flat_sales")
    )


def account_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return customers.account_name_variants(
        read_table(spark, base, "sales_report"), read_table(spark, base, "flat_sales"), FULL
    )


def account_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    return customers.account_identity_clusters(
        read_table(spark, base, "sales_report"), read_table(spark, base, "flat_sales"), FULL
    )


# -- models ------------------------------------------------------------------------

def product_cost_imputation(spark: SparkSession, base: str) -> DataFrame:
    from profitflow.plans import models

    return models.product_cost_imputation(full_ledger(spark, base), read_table(spark, base, "product_costs"), FULL)


def daily_income_forecast(spark: SparkSession, base: str) -> DataFrame:
    from profitflow.plans import models

    return models.daily_income_forecast(full_ledger(spark, base))


def sales_line_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    from profitflow.plans import models

    return models.sales_line_anomaly_scores(full_ledger(spark, base), FULL)


def customer_segments_kmeans(spark: SparkSession, base: str) -> DataFrame:
    from profitflow.plans import models

    return models.customer_segments_kmeans(full_ledger(spark, base), 4, 42, FULL)


# -- further month-end views ----------------------------------------------------------

def vat_by_month_currency(spark: SparkSession, base: str) -> DataFrame:
    return summaries.vat_by_month_currency(full_ledger(spark, base))


def gross_margin_by_salesperson(spark: SparkSession, base: str) -> DataFrame:
    return summaries.gross_margin_by_salesperson(full_ledger(spark, base))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return report_checks.quarantine_summary(read_table(spark, base, "sales_report"), FULL)


# -- movements, returns and planning ----------------------------------------------------

def credit_note_origins(spark: SparkSession, base: str) -> DataFrame:
    """Returns of the fiscal year traced to sales of that year or the one before."""
    return returns.credit_note_origins(read_table(spark, base, "sales_report"), replace(FULL, kept_years=("2019", "2020")))


def product_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Units of each product needed in the last month of the fiscal year."""
    return demand.product_demand_forecast(full_ledger(spark, base), dt.date(2020, 12, 1), FULL)


def month_restatements(spark: SparkSession, base: str) -> DataFrame:
    i = load_inputs(spark, base, ("sales_report", "usd_invoices", "fx_rates", "product_costs"))
    by_file = lf.ledger_full(i.sales_report, i.usd_invoices, i.fx_rates, i.product_costs, FULL, by_file=True)
    return movements.month_restatements(by_file, movements.posting_months(i.sales_report, FULL))


def income_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    return movements.income_change_drivers(full_ledger(spark, base), FULL)


def ledger_profile_differences(spark: SparkSession, base: str) -> DataFrame:
    return movements.ledger_profile_differences(full_ledger(spark, base), basic_ledger(spark, base))


def rate_gap_days(spark: SparkSession, base: str) -> DataFrame:
    i = load_inputs(spark, base, ("sales_report", "usd_invoices", "fx_rates"))
    return audits.rate_gap_days(i.sales_report, i.usd_invoices, i.fx_rates, FULL)


# -- closing, audit and follow-up ---------------------------------------------------------

def month_close_revaluation(spark: SparkSession, base: str) -> DataFrame:
    return closing.month_close_revaluation(full_ledger(spark, base), read_table(spark, base, "fx_rates"), FULL)


def invoice_number_gaps(spark: SparkSession, base: str) -> DataFrame:
    i = load_inputs(spark, base, ("sales_report", "usd_invoices"))
    return invoice_audit.invoice_number_gaps(i.sales_report, i.usd_invoices, FULL)


def audit_invoice_sample(spark: SparkSession, base: str) -> DataFrame:
    return invoice_audit.audit_invoice_sample(invoice_totals(spark, base), 100, FULL)


def customer_purchase_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Chance of a purchase in the last month of the fiscal year."""
    return purchases.customer_purchase_forecast(full_ledger(spark, base), dt.date(2020, 12, 1), FULL)


def ledger_lost_documents(spark: SparkSession, base: str) -> DataFrame:
    """Add the lost documents to a new ledger table and return them from it."""
    i = load_inputs(spark, base, ("sales_report", "flat_sales", "usd_invoices", "fx_rates", "product_costs"))
    table = new_folder(checkpoint_dir(spark), "ledger")
    file_upsert.upsert_lost_documents(i.sales_report, i.flat_sales, i.usd_invoices, i.fx_rates, i.product_costs, table, 0, FULL)
    return file_upsert.current_file_ledger(spark, table).drop("report_file")


def ledger_cost_restatement(spark: SparkSession, base: str, delivered_after: float | None = None) -> DataFrame:
    """Store the ledger as booked before the new costs, restate it, and report what changed per product.

    Cost rows numbered above ``delivered_after`` are the new delivery; by default the later half.
    """
    i = load_inputs(spark, base, ("sales_report", "usd_invoices", "fx_rates", "product_costs"))
    if delivered_after is None:
        delivered_after = (i.product_costs.agg({"line_no": "max"}).first()[0] or 0) / 2
    table = new_folder(checkpoint_dir(spark), "ledger")
    booked = i.product_costs.where(i.product_costs["line_no"] <= delivered_after)
    cost_restatement.store_ledger(lf.ledger_full(i.sales_report, i.usd_invoices, i.fx_rates, booked, FULL), table)
    return cost_restatement.restate_costs(spark, table, cost_restatement.cost_changes(i.product_costs, delivered_after, FULL), 1, FULL)
