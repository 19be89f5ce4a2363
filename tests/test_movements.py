"""Movements, returns, demand and rate gaps on small made-up ledgers, with the expected figures written out."""

import datetime as dt
import random

import pytest

from profitflow.plans.audits import rate_gap_days
from profitflow.plans.demand import product_demand_forecast
from profitflow.plans.ledger_full import ledger_full
from profitflow.plans.returns import credit_note_origins
from tests.test_ledger_rules import COSTS, RATES, REGISTER, REPORT, detail, header_customer, header_product

LINES = "report_file string, sale_date date, txn_number bigint, product_id string, quantity double, line_income double"


def day(month, number=5, year=2020):
    return dt.date(year, month, number)


def test_a_line_without_a_product_takes_the_cost_without_a_product(spark):
    report = spark.createDataFrame([detail(1, "02/11/2020", "IN00000010001", "100.00")], REPORT)
    costs = spark.createDataFrame([(None, 0.25, 1), ("HWD/100", 9.0, 2)], COSTS)
    rates = spark.createDataFrame([("02/11/2020", 100.0)], RATES)
    (row,) = ledger_full(report, spark.createDataFrame([], REGISTER), rates, costs).collect()
    assert (row.real_cost, row.gross_profit) == (0.25, 0.75)


def test_days_without_a_rate(spark):
    report = spark.createDataFrame(
        [
            detail(1, "02/11/2020", "IN00000010001", "100.00"), detail(2, "03/11/2020", "IN00000010002", "70.00"),
            detail(3, "03/11/2020", "IN00000010003", "50.00"), detail(4, "03/11/2020", "CN00000000042", "0.00", returns="9.00"),
            detail(5, "05/11/2020", "IN00000010004", "30.00", qty="0"), detail(6, "05/11/2020", "IN00000010005", "10.00"),
        ],
        REPORT,
    )
    register = spark.createDataFrame([(10003, "03/11/2020", "HQ", "C1", "2", "r", 1), (42, "03/11/2020", "HQ", "C1", "2", "r", 2)], REGISTER)
    rates = spark.createDataFrame([("02/11/2020", 100.0), ("03/11/2020", 0.0), ("03/11/2020", None), ("05/11/2020", 90.0)], RATES)
    got = sorted(map(tuple, rate_gap_days(report, register, rates).collect()))
    assert got == [(day(11, 3), 2, 70.0, 9.0), (day(11, 4), 0, 0.0, 0.0)]


def test_returns_go_back_to_the_latest_earlier_sale(spark):
    rng, rows, at = random.Random(3), [], 0
    for account in ("C1", None, "C2"):
        for product in ("HWD/1", "ACC/2"):
            rows += [header_customer(at + 1, account, None), header_product(at + 2, product, "x")]
            at += 2
            for _ in range(60):
                at += 1
                date = rng.choice(["", "30/02/2020", *[f"{d}/{m}/2020" for d in (1, 2, 28) for m in (1, 2, 3)]])
                kind = rng.choice(["IN", "CN"])
                rows.append((*detail(at, date, rng.choice([None, f"{kind}{rng.randint(0, 99)}"]), "1")[:4], kind, date, rng.choice([None, f"{kind}{rng.randint(0, 99)}"]), *detail(0, "", "", "")[7:]))
    got = {r.line_no: (r.sale_txn_number, r.sold_on, r.days_since_sale) for r in credit_note_origins(spark.createDataFrame(rows, REPORT)).collect()}

    def parsed(text):
        return None if text in ("", "30/02/2020") else dt.date(*map(int, reversed(text.split("/"))))

    account, product, lines = None, None, []
    for row in rows:
        if row[2] == "Customer Number:":
            account = row[3] or account
        elif row[2] != "2020":
            product = row[2]
        else:
            lines.append((row[1], row[4], parsed(row[5]), row[6], account, product))
    want = {}
    for line, kind, returned, _, account, product in lines:
        if kind == "CN":
            sales = [(d, t) for _, k, d, t, a, p in lines if k == "IN" and t and d and returned and d <= returned and (a, p) == (account, product)]
            best = max(sales, default=None)
            want[line] = (best[1], best[0], (returned - best[0]).days) if best else (None, None, None)
    assert got == want and any(v[0] for v in got.values())


@pytest.mark.parametrize("later", [[], [("f", day(12), 10009, "A", 500.0, 1.0)]])
def test_the_forecast_is_a_median_and_later_sales_do_not_change_it(spark, later):
    steady = [("f", day(m), 10001, "A", 4.0, 1.0) for m in range(1, 12)] + [("f", day(6), 10002, "A", 900.0, 1.0)]
    others = [("f", day(3), 10003, "B", 70.0, 1.0), ("f", day(3), 10004, "LAB/1", 7.0, 1.0), ("f", day(3), 42, "C", -7.0, 1.0)]
    ledger = spark.createDataFrame(steady + others + later, LINES)
    assert {r[0]: r[1] for r in product_demand_forecast(ledger, dt.date(2020, 12, 1)).collect()} == {"A": 4.0, "B": 0.0}
    assert product_demand_forecast(ledger.limit(0), dt.date(2020, 12, 1)).count() == 0
