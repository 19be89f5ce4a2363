"""Shape of the physical plans: what would hurt on a large cluster must not be there."""

import os

from profitflow import jobs
from profitflow.sources.exports import read_sales_report_csv


def _executed(df) -> str:
    """The final adaptive plan, of the very run that collects ``df``."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.split("== Initial Plan ==")[0]


def test_ledgers_have_no_single_partition_exchange_or_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for job in (jobs.full_ledger, jobs.basic_ledger, jobs.flatten_report):
        plan = _executed(job(spark, base))
        assert "SinglePartition" not in plan, job.__name__
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _executed(jobs.full_ledger(spark, base))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "sales_report" in line]
    assert scans
    for line in scans:
        assert "cost_of_sales" not in line and "percent" not in line


def test_daily_rates_are_broadcast(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    plan = _executed(jobs.full_ledger(spark, base))
    assert "BroadcastHashJoin" in plan


def test_full_ledger_flattens_and_deduplicates_once(spark, data_dir):
    plan = _executed(jobs.full_ledger(spark, os.path.join(data_dir, "sf0.001")))
    # The fill of the lines, that of the chunk summaries, and the first register row.
    assert sum(" Window " in line for line in plan.split("\n")) == 3
    assert "ReusedExchange" in plan


def test_lines_of_csv_exports_are_numbered_without_a_shuffle(spark, scratch_dir):
    for name, lines in (("a.csv", ["Customer Number:,C1", "2020,1"]), ("b.csv", ["2020,2"])):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("\n".join(["Year,Prd.", *lines]) + "\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the export were large
    try:
        report = read_sales_report_csv(spark, scratch_dir).select("report_file", "line_no", "period")
        assert "SortMergeJoin" not in report._jdf.queryExecution().sparkPlan().toString()
        assert sorted(map(tuple, report.collect())) == [("a.csv", 1, "C1"), ("a.csv", 2, "1"), ("b.csv", 1, "2")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
