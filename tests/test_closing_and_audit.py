"""Closing rates, number gaps, audit samples and purchase chances, on small made-up rows with the expected figures written out."""

import datetime as dt
import os

from pyspark.sql import functions as F

from profitflow import jobs
from profitflow.plans.closing import month_close_revaluation
from profitflow.plans.invoice_audit import audit_invoice_sample, invoice_number_gaps
from profitflow.plans.purchases import customer_purchase_forecast
from tests.test_ledger_rules import RATES, REGISTER, REPORT, detail


def day(month, number=5):
    return dt.date(2020, month, number)


def test_months_are_valued_at_their_closing_rate(spark):
    ledger = spark.createDataFrame(
        [
            (day(1), 10001, "HQ", "RTGS", 5.0, 50.0), (day(2), 10002, "HQ", "RTGS", 10.0, 100.0), (day(2), 10003, None, "RTGS", 1.0, 10.0),
            (day(3), 10004, "HQ", "RTGS", 4.0, 80.0), (day(2), 42, "HQ", "RTGS", -9.0, 0.0), (day(2), 10005, "HQ", "USD", 9.0, 90.0),
            (None, 10006, "HQ", "RTGS", 9.0, 90.0), (day(2), 10007, "HQ", "RTGS", None, 90.0),
        ],
        "sale_date date, txn_number bigint, location string, currency string, line_income double, sales_amount double",
    )
    rates = spark.createDataFrame([("1/2/2020", 10.0), ("20/02/2020", 16.0), ("20/02/2020", 20.0), ("28/02/2020", 0.0), ("29/02/2020", None)], RATES)
    got = {(r.month.month, r.location): tuple(r)[2:] for r in month_close_revaluation(ledger, rates).collect()}
    # March has no rate of its own and closes at February's.
    assert got == {(1, "HQ"): (None, 5.0, None), (2, "HQ"): (20.0, 10.0, 5.0), (2, None): (20.0, 1.0, 0.5), (3, "HQ"): (20.0, 4.0, 4.0)}
    assert month_close_revaluation(ledger.limit(0), rates).count() == 0


def test_runs_of_missing_invoice_numbers(spark):
    numbers = [(10001, "02/11/2020"), (10002, "03/11/2020"), (10002, "04/11/2020"), (10002, "31/02/2020"), (10006, ""), (5_000_000, "05/11/2020")]
    rows = [detail(i, date, f"IN00000{number}", "1") for i, (number, date) in enumerate(numbers)]
    rows += [detail(90, "02/11/2020", "CN0000000042", "1"), detail(91, "02/11/2020", None, "1"), detail(92, "02/11/2020", "IN00000x", "1")]
    entries = [10000, 10001, 10003, 10003, 10005, 10007, 6_000_000, None]
    register = spark.createDataFrame([(n, "", "HQ", "C1", "2", "r", i) for i, n in enumerate(entries)], REGISTER)
    report = spark.createDataFrame(rows, REPORT)
    got = sorted(map(tuple, invoice_number_gaps(report, register).collect()))
    assert got == [(10003, 10005, 3, 2, day(11, 4)), (10007, 4_999_999, 4_989_993, 1, None)]
    assert invoice_number_gaps(report.limit(0), register).count() == 0


def test_the_audit_sample_hits_invoices_in_proportion(spark):
    totals = spark.createDataFrame(
        [(10001, 0.10), (10002, 0.30), (10003, 0.004), (10004, -5.0), (10005, 0.60), (42, 99.0)], "txn_number bigint, invoice_total double"
    )
    # 100 cents and five points at 10, 30, 50, 70 and 90: the first lies on the end of the first invoice.
    assert {r.txn_number: r.hits for r in audit_invoice_sample(totals, 5).collect()} == {10001: 1, 10002: 1, 10005: 3}
    assert audit_invoice_sample(totals.limit(0), 5).count() == 0


def test_purchase_chances_beat_the_same_chance_for_all(spark, data_dir):
    ledger = jobs.full_ledger(spark, os.path.join(data_dir, "sf0.01")).select("account_number", "sale_date", "txn_number").checkpoint()
    month = dt.date(2020, 12, 1)
    chances = {r[0]: r[1] for r in customer_purchase_forecast(ledger, month).collect()}
    december = ledger.where((F.col("sale_date") >= month) & (F.col("sale_date") < dt.date(2021, 1, 1)) & (F.col("txn_number") >= 10000))
    buyers = {r[0] for r in december.select("account_number").distinct().collect()}
    share = len(buyers & chances.keys()) / len(chances)
    missed = sum((p - (a in buyers)) ** 2 for a, p in chances.items())
    assert len(chances) > 400 and all(0 <= p <= 1 for p in chances.values())
    assert missed <= 0.9 * sum((share - (a in buyers)) ** 2 for a in chances)
    assert chances == {r[0]: r[1] for r in customer_purchase_forecast(ledger.where(F.col("sale_date") < month), month).collect()}


def test_purchase_chances_of_few_accounts(spark):
    schema = "account_number string, sale_date date, txn_number bigint"
    steady = [("A", day(m), 10001) for m in (9, 10, 11)]
    ledger = spark.createDataFrame([*steady, ("B", day(9), 10002), ("C", day(12), 10003), (None, day(9), 10004), ("D", day(9), 42)], schema)
    got = {r[0]: r[1] for r in customer_purchase_forecast(ledger, dt.date(2020, 12, 1)).collect()}
    assert got.keys() == {"A", "B"} and 0 < got["B"] < got["A"] <= 1
    (only,) = customer_purchase_forecast(spark.createDataFrame(steady, schema), dt.date(2020, 12, 1)).collect()
    assert 0 < only.probability <= 1
    assert customer_purchase_forecast(ledger.limit(0), dt.date(2020, 12, 1)).count() == 0
