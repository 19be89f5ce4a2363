"""Summaries of a small ledger, with every expected figure written out.

The lines are made up: two sales of a USD invoice, a local sale, a local credit
note, a labour line and a line without branch, cost or date.
"""

import datetime as dt

import pytest

from profitflow.plans import summaries
from profitflow.plans.ledger_full import LEDGER_FULL_COLUMNS, LEDGER_FULL_SCHEMA

NOV = dt.date(2020, 11, 2)
DEC = dt.date(2020, 12, 1)


def line(**given):
    return tuple({**dict.fromkeys(LEDGER_FULL_COLUMNS), "quantity": 1.0, "currency": "RTGS", **given}[c] for c in LEDGER_FULL_COLUMNS)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        line(sale_date=NOV, txn_number=10001, location="HQ", salesperson="ANN", currency="USD", product_id="A", line_income=100.0, gross_profit=40.0, real_cost=60.0, vat=14.5),
        line(sale_date=NOV, txn_number=10001, location="HQ", salesperson="BOB", currency="USD", product_id="B", line_income=50.0, gross_profit=20.0, real_cost=30.0, vat=7.25),
        line(sale_date=DEC, txn_number=10002, location="RET118", salesperson="ANN", product_id="A", sales_amount=1000.0, line_income=10.0, gross_profit=-50.0, real_cost=60.0, vat=145.0),
        line(sale_date=DEC, txn_number=42, location="RET118", salesperson="ANN", product_id="A", sales_amount=0.0, sales_returns=200.0, line_income=-2.0, gross_profit=0.0, real_cost=60.0, vat=0.0),
        line(sale_date=NOV, txn_number=10003, location="HQ", product_id="LAB/1", sales_amount=300.0, line_income=3.0, gross_profit=3.0, real_cost=0.0, vat=43.5),
        line(txn_number=10004, salesperson="BOB", product_id="C", line_income=7.0),
    ]
    return spark.createDataFrame(rows, LEDGER_FULL_SCHEMA)


def figures(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_totals(ledger):
    assert figures(summaries.total_income(ledger)) == [(168.0,)]
    assert figures(summaries.total_gross_profit(ledger)) == [(13.0,)]


def test_breakdowns(ledger):
    assert figures(summaries.income_by_currency_full(ledger)) == [("RTGS", 18.0, 2), ("USD", 150.0, 1)]
    assert figures(summaries.income_by_location_full(ledger)) == [("HQ", 153.0, 1), ("RET118", 8.0, 2)]
    assert figures(summaries.profit_by_location(ledger)) == [("HQ", 63.0, 1), ("RET118", -50.0, 2)]
    assert figures(summaries.income_by_salesperson(ledger)) == [("ANN", 108.0, 1), ("BOB", 57.0, 2)]
    assert figures(summaries.lines_by_location(ledger)) == [("HQ", 3), ("RET118", 2)]
    assert figures(summaries.income_by_day(ledger)) == [(NOV, "02", 153.0), (DEC, "01", 8.0)]
    assert figures(summaries.missing_costs_full(ledger)) == [("C", 1)]


def test_vat_is_given_back_on_credit_notes(ledger):
    got = {(r.month.month, r.currency): (r.vat, r.credited_vat, r.lines) for r in summaries.vat_by_month_currency(ledger).collect()}
    assert got == {(11, "USD"): (21.75, 0.0, 2), (11, "RTGS"): (43.5, 0.0, 1), (12, "RTGS"): (145.0, -29.0, 2)}


def test_the_rollup_has_a_total_even_without_lines(ledger):
    assert figures(summaries.income_rollup_location_currency(ledger)) == [
        ("detail", "HQ", "RTGS", 3.0, 1), ("detail", "HQ", "USD", 150.0, 2), ("detail", "RET118", "RTGS", 8.0, 2),
        ("location", "HQ", None, 153.0, 3), ("location", "RET118", None, 8.0, 2), ("total", None, None, 161.0, 5),
    ]
    assert figures(summaries.income_rollup_location_currency(ledger.limit(0))) == [("total", None, None, 0.0, 0)]
