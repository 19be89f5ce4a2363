"""Month-end runs write their tables and files, and the files read back to the ledger."""

import os

import pytest
from pyspark.sql import functions as F

from profitflow.plans.ledger_full import LEDGER_FULL_SCHEMA
from profitflow.runs import FULL_SUMMARIES, latest_run, run_basic_ledger, run_full_ledger
from profitflow.sources import load_csv_inputs
from tests import golden


def test_full_run_round_trips(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = run_full_ledger(spark, base, os.path.join(scratch_dir, "full"))
    table = spark.read.parquet(out.ledger_table)
    csv = spark.read.option("header", True).schema(LEDGER_FULL_SCHEMA).csv(out.ledger_csv)
    assert csv.count() == table.count() > 0
    diff = table.exceptAll(csv).count() + csv.exceptAll(table).count()
    assert diff == 0
    missing = spark.read.option("header", True).csv(out.missing_costs_csv)
    assert missing.columns == ["product_id", "line_count"]
    assert missing.count() == table.where(F.col("real_cost").isNull() & F.col("product_id").isNotNull()).select(
        "product_id"
    ).distinct().count()
    assert spark.read.parquet(out.quarantine_table).columns == ["report_file", "line_no", "field", "value"]


def test_basic_run_writes_na_for_missing(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = run_basic_ledger(spark, base, os.path.join(scratch_dir, "basic"))
    text = spark.read.text(out.ledger_csv)
    assert text.where(F.col("value").contains(",NA,") | F.col("value").endswith(",NA")).count() > 0
    assert spark.read.parquet(out.duplicates_table).count() >= 0


def test_a_second_run_adds_a_newer_folder(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    target = os.path.join(scratch_dir, "twice")
    first = run_full_ledger(spark, base, target)
    second = run_full_ledger(spark, base, target)
    assert first.ledger_table != second.ledger_table
    assert latest_run(spark, target) == os.path.dirname(second.ledger_table)
    assert spark.read.parquet(first.ledger_table).count() == spark.read.parquet(second.ledger_table).count()


# Made up for the test: two lines of one USD invoice, one of them exported twice, and a local sale.
FLAT_SALES_CSV = """Date,Transaction Number,Type,Customer Number,Customer Name,Product ID,Product Name,Location,Salesprsn,Quantity,Sales Amount,Sales Returns
02/11/2020,IN00000010002,IN,C001,Alpha Ltd,HWD/100,Laptop,SCBYO,BOB,1,"6,000.00",0.00
02/11/2020,IN00000010002,IN,C001,Alpha Ltd,HWD/100,Laptop,SCBYO,BOB,1,"6,000.00",0.00
3/11/2020,IN00000010003,IN,C002,Beta Ltd,ACC/200,Cable,HQ,ANN,2,800.00,0.00
"""


@pytest.fixture()
def exports(scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    for name in ("sales_report", "fx_rates", "usd_invoices", "product_costs"):
        with open(os.path.join(folder, f"{name}.csv"), "w") as file:
            file.write(getattr(golden, f"{name.upper()}_CSV"))
    with open(os.path.join(folder, "flat_sales.csv"), "w") as file:
        file.write(FLAT_SALES_CSV)
    return folder


def test_full_run_from_csv_exports_writes_the_summaries(spark, exports, scratch_dir):
    out = run_full_ledger(spark, exports, os.path.join(scratch_dir, "csv"), load_csv_inputs)
    assert spark.read.parquet(out.ledger_table).count() == len(golden.EXPECTED_FULL)
    total = spark.read.option("header", True).csv(f"{out.summaries}/total_income").first()
    assert float(total[0]) == 240.0
    assert sorted(os.listdir(out.summaries)) == sorted(job.__name__ for job in FULL_SUMMARIES)


def test_basic_run_from_csv_exports(spark, exports, scratch_dir):
    out = run_basic_ledger(spark, exports, os.path.join(scratch_dir, "csv"), load_csv_inputs)
    rows = {r.txn_number: r for r in spark.read.parquet(out.ledger_table).collect()}
    assert len(rows) == 2 and {r.customer_number for r in rows.values()} == {"C001", "C002"}
    assert rows[10003].line_income == 10.0


def test_cells_with_commas_quotes_line_breaks_and_missing_values_survive(spark, scratch_dir):
    # Made up for the test: names as people type them.
    names = ['Smith ""Big"", Ltd', " outer spaces ", "Crème\nbrûlée", "back\\slash", "", "NA"]
    lines = ["Year,Prd.,Type,Date,Transaction Number,Location,Salesprsn,Quantity,Sales Amount,Sales Returns,Cost of Sales,Percent"]
    lines += [f'Customer Number:,C{i},,"{name}",,,HQ,,,,,{i}' for i, name in enumerate(names)]
    os.makedirs(os.path.join(scratch_dir, "sales_report.csv"))
    for file in ("a.csv", "b.csv"):
        with open(os.path.join(scratch_dir, "sales_report.csv", file), "w") as out:
            out.write("\n".join(lines) + "\n")
    rows = load_csv_inputs(spark, scratch_dir, ("sales_report",)).sales_report.collect()
    want = ['Smith "Big", Ltd', " outer spaces ", "Crème\nbrûlée", "back\\slash", None, None]
    for file in ("a.csv", "b.csv"):
        got = sorted((r.line_no, r.period, r.sale_date, r.salesperson, r.percent) for r in rows if r.report_file == file)
        assert got == [(i + 1, f"C{i}", name, "HQ", str(i)) for i, name in enumerate(want)]


def test_a_run_writes_the_figures_of_all_reports(spark, exports, scratch_dir):
    full = spark.read.parquet(run_full_ledger(spark, exports, os.path.join(scratch_dir, "full"), load_csv_inputs).reports_table)
    got = {(r.report, r.item): (r.value, r["rank"]) for r in full.collect()}
    assert got[("total_income", None)] == (240.0, None) and got[("income_by_currency_full", "USD")] == (180.0, 1)
    assert got[("income_by_currency_full", "RTGS")] == (60.0, 2) and got[("income_by_day", "2020-11-02")] == (180.0, None)
    basic = spark.read.parquet(run_basic_ledger(spark, exports, os.path.join(scratch_dir, "basic"), load_csv_inputs).reports_table)
    assert {r.report for r in basic.collect()} == {"income_by_currency_basic", "transactions_by_currency", "income_by_location_basic", "missing_costs_basic"}
