"""Month-end runs: build a ledger once, write it, and derive the hand-off files from it.

The ledger is written as a parquet table first and everything after reads
that table back, so the expensive plan runs once and its lineage is cut at
a durable folder.  The month's summaries are CSV files derived from that table,
and one table that holds the figures of all reports.  Each run writes into a new
folder ``run-<time>-<id>`` below the output folder.  A marker file is written last, and the newest run
that has one replaces earlier ones for readers (``latest_run``), so a run that
stopped half-way never becomes current.  Nothing already written is removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitflow.config import BASIC, FULL
from profitflow.plans import audits, lookups, summaries
from profitflow.plans.ledger_basic import ledger_basic
from profitflow.plans.ledger_full import ledger_full
from profitflow.plans.report import sales_report_validation
from profitflow.sources import LedgerInputs, load_inputs, write_csv, write_table

#: The marker file of a complete run.
COMPLETE = "_COMPLETE"
#: Opens the named inputs of a folder: parquet tables or CSV exports.
Loader = Callable[[SparkSession, str, tuple[str, ...]], LedgerInputs]

FULL_SUMMARIES = (
    summaries.total_income,
    summaries.total_gross_profit,
    summaries.income_by_currency_full,
    summaries.income_by_location_full,
    summaries.income_by_salesperson,
    summaries.profit_by_location,
    summaries.lines_by_location,
    summaries.income_by_day,
)
BASIC_SUMMARIES = (summaries.income_by_currency_basic, summaries.income_by_location_basic, summaries.transactions_by_currency)

#: Column that names an item, column of its figure, and whether the report ranks its items.
FULL_REPORTS = {
    summaries.total_income: (None, "total_income", False),
    summaries.total_gross_profit: (None, "total_gross_profit", False),
    summaries.income_by_currency_full: ("currency", "income", True),
    summaries.income_by_location_full: ("location", "income", True),
    summaries.lines_by_location: ("location", "line_count", False),
    summaries.income_by_salesperson: ("salesperson", "income", True),
    summaries.profit_by_location: ("location", "gross_profit", True),
    summaries.missing_costs_full: ("product_id", "line_count", False),
    summaries.income_by_day: ("sale_date", "income", False),
}
BASIC_REPORTS = {
    summaries.income_by_currency_basic: ("currency", "income", False),
    summaries.transactions_by_currency: ("currency", "transactions", False),
    summaries.income_by_location_basic: ("location", "income", False),
    summaries.missing_costs_basic: ("product_id", "line_count", False),
}


def report_figures(ledger: DataFrame, reports: dict) -> DataFrame:
    """(report, item, value, rank): the figures of several reports over one written ledger."""
    parts = []
    for job, (item, value, ranked) in reports.items():
        parts.append(job(ledger).select(
            F.lit(job.__name__).alias("report"),
            (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
            F.col(value).cast("double").alias("value"),
            (F.col("rank") if ranked else F.lit(None)).cast("int").alias("rank"),
        ))
    return reduce(DataFrame.unionByName, parts)


def write_summaries(ledger: DataFrame, jobs: tuple[Callable[[DataFrame], DataFrame], ...], folder: str, null_value: str) -> None:
    """One CSV file below ``folder`` for each summary of a written ledger, named after its function."""
    for job in jobs:
        write_csv(job(ledger), f"{folder}/{job.__name__}", null_value=null_value, single_file=True)


@dataclass(frozen=True)
class FullRunOutputs:
    ledger_table: str
    ledger_csv: str
    quarantine_table: str
    missing_costs_csv: str
    register_table: str
    current_costs_table: str
    duplicates_table: str
    reports_table: str
    summaries: str


def new_run_folder(out_dir: str) -> str:
    """A fresh folder below ``out_dir`` for one run; names sort by start time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out_dir.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, run_dir: str) -> None:
    """Mark a run as complete; call it after everything else is written."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run_dir}/{COMPLETE}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest complete run folder below ``out_dir``, or None."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("run-")]
    names = sorted(p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, COMPLETE)))
    return f"{out_dir.rstrip('/')}/{names[-1]}" if names else None


def full_run_outputs(run_dir: str) -> FullRunOutputs:
    o = run_dir.rstrip("/")
    return FullRunOutputs(
        ledger_table=f"{o}/ledger_full",
        ledger_csv=f"{o}/ledger_full_csv",
        quarantine_table=f"{o}/sales_report_quarantine",
        missing_costs_csv=f"{o}/missing_costs_full",
        register_table=f"{o}/usd_register_clean",
        current_costs_table=f"{o}/current_product_costs",
        duplicates_table=f"{o}/ledger_duplicate_rows",
        reports_table=f"{o}/reports",
        summaries=f"{o}/summaries",
    )


def run_full_ledger(spark: SparkSession, base: str, out_dir: str, load: Loader = load_inputs) -> FullRunOutputs:
    """Build the full-profile ledger of ``base`` and write it with its hand-off files.

    Writes into a new run folder below ``out_dir``: the quarantine of rejected report
    rows (with the failing field), the cleaned register and current costs,
    the ledger table, the ledger CSV (header, blank for missing), repeated
    ledger rows for inspection, the missing-cost CSV (``product_id,line_count``),
    the ``FULL_SUMMARIES`` and one table with the figures of all reports.
    """
    run_dir = new_run_folder(out_dir)
    out = full_run_outputs(run_dir)
    i = load(spark, base, ("sales_report", "usd_invoices", "fx_rates", "product_costs"))
    write_table(sales_report_validation(i.sales_report, FULL), out.quarantine_table)
    write_table(lookups.usd_register_clean(i.usd_invoices, FULL), out.register_table)
    write_table(lookups.current_product_costs(i.product_costs), out.current_costs_table)
    write_table(ledger_full(i.sales_report, i.usd_invoices, i.fx_rates, i.product_costs, FULL), out.ledger_table)
    ledger = spark.read.parquet(out.ledger_table)
    write_csv(ledger, out.ledger_csv, null_value="")
    write_table(summaries.ledger_duplicate_rows(ledger), out.duplicates_table)
    write_table(report_figures(ledger, FULL_REPORTS), out.reports_table)
    write_csv(summaries.missing_costs_full(ledger), out.missing_costs_csv, null_value="", single_file=True)
    write_summaries(ledger, FULL_SUMMARIES, out.summaries, null_value="")
    finish_run(spark, run_dir)
    return out


@dataclass(frozen=True)
class BasicRunOutputs:
    duplicates_table: str
    ledger_table: str
    ledger_csv: str
    missing_costs_csv: str
    reports_table: str
    summaries: str


def run_basic_ledger(spark: SparkSession, base: str, out_dir: str, load: Loader = load_inputs) -> BasicRunOutputs:
    """Audit repeated raw lines, then build and write the basic-profile ledger.

    The ledger CSV prints missing values as ``NA``.
    """
    o = new_run_folder(out_dir)
    out = BasicRunOutputs(
        duplicates_table=f"{o}/flat_sales_duplicates",
        ledger_table=f"{o}/ledger_basic",
        ledger_csv=f"{o}/ledger_basic_csv",
        missing_costs_csv=f"{o}/missing_costs_basic",
        reports_table=f"{o}/reports",
        summaries=f"{o}/summaries",
    )
    i = load(spark, base, ("flat_sales", "usd_invoices", "fx_rates", "product_costs"))
    write_table(audits.flat_sales_duplicate_rows(i.flat_sales), out.duplicates_table)
    write_table(ledger_basic(i.flat_sales, i.usd_invoices, i.fx_rates, i.product_costs, BASIC), out.ledger_table)
    ledger = spark.read.parquet(out.ledger_table)
    write_csv(ledger, out.ledger_csv, null_value="NA")
    write_table(report_figures(ledger, BASIC_REPORTS), out.reports_table)
    write_csv(summaries.missing_costs_basic(ledger, BASIC), out.missing_costs_csv, null_value="NA", single_file=True)
    write_summaries(ledger, BASIC_SUMMARIES, out.summaries, null_value="NA")
    finish_run(spark, o)
    return out
