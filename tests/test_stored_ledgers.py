"""Ledger tables that later deliveries change: restated costs, lost documents and matched invoices."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from profitflow import jobs
from profitflow.plans.ledger_full import ledger_full
from profitflow.plans.lookups import usd_register_clean
from profitflow.sources import load_inputs
from profitflow.streaming import cost_restatement, file_upsert
from tests.test_ledger_rules import COSTS, FLAT, RATES, REGISTER, REPORT, detail

FULL_INPUTS = ("sales_report", "usd_invoices", "fx_rates", "product_costs")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_restated_ledger_equals_a_new_one(spark, data_dir, scratch_dir, folder):
    i = load_inputs(spark, os.path.join(data_dir, folder), FULL_INPUTS)
    middle = i.product_costs.agg(F.max("line_no")).first()[0] / 2
    booked = ledger_full(i.sales_report, i.usd_invoices, i.fx_rates, i.product_costs.where(F.col("line_no") <= middle))
    cost_restatement.store_ledger(booked, scratch_dir)
    changes = cost_restatement.cost_changes(i.product_costs, middle)
    report = rows(cost_restatement.restate_costs(spark, scratch_dir, changes, 1))
    whole = ledger_full(i.sales_report, i.usd_invoices, i.fx_rates, i.product_costs)
    assert rows(cost_restatement.stored_ledger(spark, scratch_dir)) == rows(whole)
    assert report and report == rows(cost_restatement.restate_costs(spark, scratch_dir, changes, 1))

    def profit(ledger):
        return ledger.where("product_id is not null").agg(F.sum("gross_profit")).first()[0] or 0.0

    assert sum(r[5] - r[4] for r in report) == pytest.approx(profit(whole) - profit(booked), abs=1e-3)


def test_costs_that_come_change_and_go(spark, scratch_dir):
    costs = [("A", 1.0, 1), ("B", 2.0, 2), ("C", 3.0, 3), ("LAB/1", 4.0, 4), ("A", None, 11), ("B", 2.0, 12), ("D", 5.0, 13), ("LAB/1", 6.0, 14), ("E", 1.0, 15), (None, 1.0, 16)]
    changes = cost_restatement.cost_changes(spark.createDataFrame(costs, COSTS), 10)
    assert {tuple(r) for r in changes.collect()} == {("A", 1.0, None), ("D", None, 5.0), ("E", None, 1.0), (None, None, 1.0)}
    ledger = [(10001, "A", 10.0, 1.0, 9.0), (42, "A", -10.0, 1.0, 0.0), (10002, "D", 7.0, None, None), (10003, "C", 4.0, 3.0, 1.0), (10004, None, 4.0, None, None)]
    stored = spark.createDataFrame(ledger, "txn_number bigint, product_id string, line_income double, real_cost double, gross_profit double")
    cost_restatement.store_ledger(stored, scratch_dir)
    got = {tuple(r) for r in cost_restatement.restate_costs(spark, scratch_dir, changes, 1).collect()}
    assert got == {("A", 1.0, None, 2, 9.0, 0.0), ("D", None, 5.0, 1, 0.0, 2.0)}
    now = {r.txn_number: (r.real_cost, r.gross_profit) for r in cost_restatement.stored_ledger(spark, scratch_dir).collect()}
    assert now == {10001: (None, None), 42: (None, 0.0), 10002: (5.0, 2.0), 10003: (3.0, 1.0), 10004: (1.0, 3.0)}


def flat(txn, amount, date="02 Nov 2020", qty="1", file="e1", product="HWD/100"):
    return (file, dt.datetime(2020, 11, 3), date, txn, "IN", "C1", "Alpha", product, "Laptop", "118ENT", "ANN", qty, amount, "0.00")


def test_lost_documents_join_the_ledger_once(spark, scratch_dir):
    report = spark.createDataFrame([detail(1, "02/11/2020", "IN00000010001", "100.00"), ("f1", 2, "Customer Total:", *[None] * 3, "IN00000010002", *[None] * 7)], REPORT)
    lines = [
        flat("IN00000010001", "999"),  # the report holds this document
        flat("IN00000010002", "1,000.00"), flat("IN00000010002", "1,000.00", file="e2"), flat("IN00000010002", "1000", date="2/11/20"),
        flat("IN00000010002", "3000", product="ACC/1"), flat("IN00000010002", "50", qty="0"),
        flat("IN00000010003", "10", date="02/11/2019"), flat("IN00000010003", "10", date="soon"), flat("IN00000010003", "1.0.0"), flat("INx", "10"),
    ]
    flat_sales = spark.createDataFrame(lines, FLAT)
    register = spark.createDataFrame([(10002, "", "HQ", "C1", "1145", "r", 1)], REGISTER)
    lookups = (register, spark.createDataFrame([("02/11/2020", 100.0)], RATES), spark.createDataFrame([("HWD/100", 50.0, 1)], COSTS))
    file_upsert.upsert_report_files(report, *lookups, scratch_dir, 0)
    for run in (1, 2):
        file_upsert.upsert_lost_documents(report, flat_sales, *lookups, scratch_dir, run)
    table = file_upsert.current_file_ledger(spark, scratch_dir)
    got = sorted((r.report_file, r.txn_number, r.product_id or "", r.location, round(r.line_income, 6)) for r in table.collect())
    # The invoice of 1,000 USD net is shared over 4,050: the line without a quantity takes part in the total.
    assert got == [
        ("(lost documents)", 10002, "ACC/1", "RET118", round(1000 * 3000 / 4050, 6)),
        ("(lost documents)", 10002, "HWD/100", "RET118", round(1000 * 1000 / 4050, 6)),
        ("f1", 10001, "", "HQ", 1.0),
    ]
    rejected = spark.read.parquet(f"{scratch_dir}/lost_quarantine/_batch=2").select("document", "field", "value")
    assert rows(rejected) == {("IN00000010003", "sale_date", "soon"): 1, ("IN00000010003", "sales_amount", "1.0.0"): 1, ("INx", "txn_number", "INx"): 1}
