"""Ledger rules on tiny made-up inputs: one test per quirk or profile difference."""

import pytest
from pyspark.sql import functions as F
from profitflow.plans.ledger_full import invoice_totals, ledger_full
from profitflow.plans.report import flatten_report, sales_report_validation

REPORT = (
    "report_file string, line_no bigint, marker string, period string, doc_type string, sale_date string, "
    "txn_number string, location string, salesperson string, quantity string, sales_amount string, "
    "sales_returns string, cost_of_sales string, percent string"
)
REGISTER = "inv_num bigint, inv_date string, location string, acc_num string, usd string, register_file string, line_no bigint"
RATES = "rate_date string, fx_rate double"
COSTS = "product_id string, real_cost double, line_no bigint"
FLAT = (
    "export_file string, exported_at timestamp, sale_date string, txn_number string, doc_type string, "
    "customer_number string, customer_name string, product_id string, product_name string, location string, "
    "salesperson string, quantity string, sales_amount string, sales_returns string"
)


def detail(line, date, txn, amount, qty="1", returns="0.00", loc="HQ", file="f1"):
    return (file, line, "2020", "11", "IN", date, txn, loc, "ANN", qty, amount, returns, "0", "0")


def header_customer(line, number, name, file="f1"):
    return (file, line, "Customer Number:", number, None, name, None, None, None, None, None, None, None, None)


def header_product(line, pid, name, file="f1"):
    return (file, line, pid, name, None, None, None, None, None, None, None, None, None, None)


@pytest.fixture()
def lookups(spark):
    register = spark.createDataFrame([], REGISTER)
    rates = spark.createDataFrame([("02/11/2020", 100.0), ("03/11/2020", 80.0)], RATES)
    costs = spark.createDataFrame([("HWD/100", 50.0, 1)], COSTS)
    return register, rates, costs


def _ledger(spark, rows, register, rates, costs):
    return ledger_full(spark.createDataFrame(rows, REPORT), register, rates, costs)


def test_detail_before_any_header_is_kept_with_nulls(spark, lookups):
    rows = [detail(1, "02/11/2020", "IN00000010001", "100.00")]
    (r,) = _ledger(spark, rows, *lookups).collect()
    assert r.account_number is None and r.product_id is None and r.line_income == 1.0


def test_blank_customer_name_keeps_previous_name(spark):
    rows = [
        header_customer(1, "C1", "Alpha"),
        header_product(2, "HWD/100", "Laptop"),
        header_customer(3, "C2", None),
        detail(4, "02/11/2020", "IN00000010001", "1.00"),
    ]
    (r,) = flatten_report(spark.createDataFrame(rows, REPORT)).collect()
    assert (r.account_number, r.account_name, r.product_id) == ("C2", "Alpha", "HWD/100")


def test_fill_never_enters_the_next_file(spark):
    rows = [header_customer(1, "C1", "Alpha", file="a"), detail(1, "02/11/2020", "IN00000010001", "1.00", file="b")]
    (r,) = flatten_report(spark.createDataFrame(rows, REPORT)).collect()
    assert r.account_number is None


def test_amount_spellings_collapse_into_one_line(spark, lookups):
    rows = [detail(1, "02/11/2020", "IN00000010001", "1,000.00"), detail(2, "02/11/2020", "IN00000010001", "1000.00")]
    assert _ledger(spark, rows, *lookups).count() == 1


def test_bad_cells_are_quarantined_not_raised(spark, lookups):
    rows = [
        detail(1, "31/02/2020", "IN00000010001", "5.00"),
        detail(2, "02/11/2020", "IN00000010002", "(5.00)"),
        detail(3, "02/11/2020", "", "5.00"),
        detail(4, "02/11/2020", "IN00000010004", "5.00"),
    ]
    report = spark.createDataFrame(rows, REPORT)
    fields = sorted((r.line_no, r.field, r.value) for r in sales_report_validation(report).collect())
    assert fields == [(1, "sale_date", "31/02/2020"), (2, "sales_amount", "(5.00)"), (3, "txn_number", None)]
    assert [r.txn_number for r in _ledger(spark, rows, *lookups).collect()] == [10004]


def test_credit_note_bound(spark, lookups):
    rows = [
        detail(1, "02/11/2020", "IN00000009999", "0.00", qty="-1", returns="100.00"),
        detail(2, "02/11/2020", "IN00000010000", "100.00"),
    ]
    got = {r.txn_number: r for r in _ledger(spark, rows, *lookups).collect()}
    assert got[9999].line_income == -1.0 and got[9999].gross_profit == 0.0
    assert got[10000].line_income == 1.0


def test_register_number_equal_to_credit_note_gives_usd_credit(spark, lookups):
    _, rates, costs = lookups
    register = spark.createDataFrame([(42, "02/11/2020", "HQ", "C1", "11.45", "r", 1)], REGISTER)
    rows = [detail(1, "02/11/2020", "CN00000000042", "0.00", qty="-1", returns="100.00")]
    (r,) = _ledger(spark, rows, register, rates, costs).collect()
    assert r.currency == "USD" and r.line_income == -1.0 and r.vat < 0


def test_two_rates_for_a_day_duplicate_the_line_and_its_total(spark):
    register = spark.createDataFrame([(10001, "02/11/2020", "HQ", "C1", "229.00", "r", 1)], REGISTER)
    rates = spark.createDataFrame([("02/11/2020", 100.0), ("02/11/2020", 90.0)], RATES)
    costs = spark.createDataFrame([], COSTS)
    report = spark.createDataFrame([detail(1, "02/11/2020", "IN00000010001", "100.00")], REPORT)
    led = ledger_full(report, register, rates, costs)
    assert led.count() == 2
    (t,) = invoice_totals(report, rates).collect()
    assert t.invoice_total == 200.0 and t.lines == 2


def test_null_sale_date_matches_null_dated_rate(spark):
    rates = spark.createDataFrame([("not a date", 50.0)], RATES)
    rows = [detail(1, "", "IN00000010001", "100.00")]
    (r,) = _ledger(spark, rows, spark.createDataFrame([], REGISTER), rates, spark.createDataFrame([], COSTS)).collect()
    assert r.sale_date is None and r.fx_rate == 50.0 and r.line_income == 2.0


def test_zero_rate_and_zero_total_give_null(spark):
    rates = spark.createDataFrame([("02/11/2020", 0.0)], RATES)
    register = spark.createDataFrame([(10002, "02/11/2020", "HQ", "C1", "10.00", "r", 1)], REGISTER)
    rows = [detail(1, "02/11/2020", "IN00000010001", "100.00"), detail(2, "02/11/2020", "IN00000010002", "0.00")]
    got = {r.txn_number: r for r in _ledger(spark, rows, register, rates, spark.createDataFrame([], COSTS)).collect()}
    assert got[10001].income is None and got[10002].line_income is None


def test_zero_and_blank_quantity_lines_share_then_drop(spark):
    register = spark.createDataFrame([(10001, "02/11/2020", "HQ", "C1", "229.00", "r", 1)], REGISTER)
    rows = [
        detail(1, "02/11/2020", "IN00000010001", "100.00"),
        detail(2, "02/11/2020", "IN00000010001", "100.00", qty="0", loc="X"),
        detail(3, "02/11/2020", "IN00000010001", "200.00", qty="", loc="Y"),
    ]
    (r,) = _ledger(spark, rows, register, spark.createDataFrame([], RATES), spark.createDataFrame([], COSTS)).collect()
    assert r.line_income == pytest.approx(50.0)


def test_last_cost_row_wins_even_when_blank(spark):
    costs = spark.createDataFrame([("HWD/100", 50.0, 1), ("HWD/100", None, 2)], COSTS)
    rows = [header_product(1, "HWD/100", "Laptop"), detail(2, "02/11/2020", "IN00000010001", "100.00")]
    (r,) = _ledger(spark, rows, spark.createDataFrame([], REGISTER), spark.createDataFrame([], RATES), costs).collect()
    assert r.real_cost is None


def _flat(spark, rows):
    return spark.createDataFrame(
        [("e1", None, d, t, "IN", "C1", "Alpha", p, "X", loc, "ANN", "1", a, "0.00") for d, t, p, loc, a in rows], FLAT
    )


def test_header_only_report_gives_empty_ledger_and_zero_totals(spark, lookups):
    from profitflow.plans.summaries import total_gross_profit, total_income

    led = _ledger(spark, [header_customer(1, "C1", "Alpha")], *lookups)
    assert led.count() == 0
    assert total_income(led).first()[0] == 0.0 and total_gross_profit(led).first()[0] == 0.0


def test_null_location_left_out_of_full_reports(spark, lookups):
    from profitflow.plans.summaries import income_by_location_full

    rows = [detail(1, "02/11/2020", "IN00000010001", "100.00", loc=None)]
    assert income_by_location_full(_ledger(spark, rows, *lookups)).count() == 0


def test_no_python_udf_in_the_ledger_plan(spark, lookups):
    rows = [detail(1, "02/11/2020", "IN00000010001", "100.00")]
    plan = _ledger(spark, rows, *lookups)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
