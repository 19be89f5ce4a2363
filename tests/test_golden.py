import os

import pytest
from pyspark.sql import functions as F

from profitflow.plans.ledger_full import ledger_full
from profitflow.sources import (
    read_fx_rates_csv,
    read_product_costs_csv,
    read_sales_report_csv,
    read_usd_invoices_csv,
)
from tests import golden


@pytest.fixture()
def golden_files(scratch_dir):
    paths = {}
    for name, text in [
        ("sales_report", golden.SALES_REPORT_CSV),
        ("fx_rates", golden.FX_RATES_CSV),
        ("usd_invoices", golden.USD_INVOICES_CSV),
        ("product_costs", golden.PRODUCT_COSTS_CSV),
    ]:
        path = os.path.join(scratch_dir, f"{name}.csv")
        with open(path, "w") as fh:
            fh.write(text)
        paths[name] = path
    return paths


@pytest.fixture()
def golden_inputs(spark, golden_files):
    return dict(
        sales_report=read_sales_report_csv(spark, golden_files["sales_report"]),
        usd_invoices=read_usd_invoices_csv(spark, golden_files["usd_invoices"]),
        fx_rates=read_fx_rates_csv(spark, golden_files["fx_rates"]),
        product_costs=read_product_costs_csv(spark, golden_files["product_costs"]),
    )


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


def test_report_reader_numbers_lines(golden_inputs):
    rows = golden_inputs["sales_report"].orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 19))
    assert rows[0].marker == "Customer Number:" and rows[0].period == "C001"
    assert rows[2].sales_amount == "6,000.00"


def test_full_ledger_golden(golden_inputs):
    led = ledger_full(**golden_inputs)
    rows = led.collect()
    got = sorted(
        (
            r.txn_number,
            r.account_number,
            r.product_id,
            r.location,
            r.currency,
            r.income,
            r.line_income,
            r.real_cost,
            r.gross_profit,
            r.vat,
        )
        for r in rows
    )
    want = sorted(golden.EXPECTED_FULL)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5]
        assert all(_close(a, b) for a, b in zip(g[5:], w[5:])), (g, w)


def test_full_ledger_totals(golden_inputs):
    led = ledger_full(**golden_inputs)
    r = led.agg(F.sum("line_income").alias("i"), F.sum("gross_profit").alias("g")).first()
    assert abs(r.i - 240) < 1e-9 and abs(r.g - 140) < 1e-9
