"""Keep a full-profile ledger table current as banded report files arrive.

Each run processes some report files (new or re-delivered) and writes, into
folders of its own run id, the ledger of each file on its own and its
quarantine.  Only then does it write its manifest entry, which is the
commit: readers take, per report file, the rows of the latest committed run
that processed it.  A run stopped half-way has no manifest entry, so it is
invisible, and running it again under the same id replaces its folders.  A
re-delivered file replaces its earlier rows, even when it now has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profitflow.config import FULL, LedgerConfig
from profitflow.plans.ledger_full import LEDGER_FULL_COLUMNS, LEDGER_FULL_SCHEMA, ledger_full
from profitflow.plans.lost_documents import lost_documents_ledger, lost_lines, rejected_lost_lines
from profitflow.plans.report import sales_report_validation
from profitflow.streaming.versioned import BATCH_COL, read_batches, write_batch

#: Names the documents taken from the flat export, in place of a report file.
LOST_DOCUMENTS = "(lost documents)"
MANIFEST_SCHEMA = StructType().add("report_file", "string").add("run_id", "long")


def committed_runs(spark: SparkSession, table: str) -> DataFrame:
    """(report_file, run_id) of every committed run."""
    return read_batches(spark, f"{table}/manifest", MANIFEST_SCHEMA).select("report_file", "run_id")


def next_run_id(spark: SparkSession, table: str) -> int:
    """One past the latest committed run (a stopped run is retried under the same id)."""
    latest = committed_runs(spark, table).agg(F.max("run_id")).first()[0]
    return 0 if latest is None else int(latest) + 1


def pending_files(spark: SparkSession, report_files: DataFrame, table: str) -> DataFrame:
    """Report files of ``report_files`` that no committed run has processed."""
    done = committed_runs(spark, table).select("report_file")
    return report_files.select("report_file").distinct().join(done, "report_file", "left_anti")


def upsert_report_files(
    sales_report: DataFrame,
    usd_invoices: DataFrame,
    fx_rates: DataFrame,
    product_costs: DataFrame,
    table: str,
    run_id: int,
    cfg: LedgerConfig = FULL,
) -> None:
    """Process every report file in ``sales_report`` as run ``run_id`` and commit it."""
    ledger = ledger_full(sales_report, usd_invoices, fx_rates, product_costs, cfg, by_file=True)
    write_batch(ledger, f"{table}/ledger", run_id)
    write_batch(sales_report_validation(sales_report, cfg), f"{table}/quarantine", run_id)
    files = sales_report.select("report_file").distinct().withColumn("run_id", F.lit(run_id).cast("long"))
    write_batch(files, f"{table}/manifest", run_id)


def upsert_lost_documents(
    sales_report: DataFrame,
    flat_sales: DataFrame,
    usd_invoices: DataFrame,
    fx_rates: DataFrame,
    product_costs: DataFrame,
    table: str,
    run_id: int,
    cfg: LedgerConfig = FULL,
) -> None:
    """Add the documents that ``sales_report`` lost but the flat export holds, as run ``run_id``.

    They take the place of those added by earlier runs, so nothing is added
    twice, and a document that a later report file does hold drops out again.
    Cells that keep a line out are written to the table ``lost_quarantine``.
    """
    lost = lost_lines(sales_report, flat_sales)
    ledger = lost_documents_ledger(lost, usd_invoices, fx_rates, product_costs, cfg)
    write_batch(ledger.select(F.lit(LOST_DOCUMENTS).alias("report_file"), *LEDGER_FULL_COLUMNS), f"{table}/ledger", run_id)
    write_batch(rejected_lost_lines(lost, cfg), f"{table}/lost_quarantine", run_id)
    done = lost.sparkSession.range(1).select(F.lit(LOST_DOCUMENTS).alias("report_file"), F.lit(run_id).cast("long").alias("run_id"))
    write_batch(done, f"{table}/manifest", run_id)


def _latest(spark: SparkSession, table: str, name: str, schema: StructType | str) -> DataFrame:
    runs = committed_runs(spark, table)
    latest = runs.groupBy("report_file").agg(F.max("run_id").alias("_run"))
    rows = read_batches(spark, f"{table}/{name}", schema)
    return rows.join(
        latest, (rows["report_file"] == latest["report_file"]) & (rows[BATCH_COL] == latest["_run"]), "left_semi"
    )


def current_file_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The ledger table as of the last committed run, tagged with each row's report file."""
    schema = f"report_file string, {LEDGER_FULL_SCHEMA}"
    return _latest(spark, table, "ledger", schema).select("report_file", *LEDGER_FULL_COLUMNS)


def current_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected rows of the report files as of the last committed run."""
    schema = StructType().add("report_file", "string").add("line_no", "long").add("field", "string")
    schema = schema.add("value", "string")
    return _latest(spark, table, "quarantine", schema).select("report_file", "line_no", "field", "value")
