"""Column functions on small hand-made values, odd ones included."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from profitflow.config import FULL
from profitflow.functions import (
    amount_is_valid,
    category_rank,
    day_label,
    default_currency,
    exact_sum,
    is_credit_note,
    is_labour,
    parse_amount,
    parse_lenient_date,
    parse_report_date,
    parse_txn_number,
    recode,
    report_date_is_valid,
    to_number,
    txn_number_is_valid,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,want,valid",
    [
        ("6,000.00", 6000.0, True),
        ("1000.00", 1000.0, True),
        (" 12.5 ", 12.5, True),
        ("-3", -3.0, True),
        ("(5.00)", None, False),
        ("n/a", None, False),
        ("", None, True),
        ("   ", None, True),
        (None, None, True),
        ("1e3", None, False),
    ],
)
def test_parse_amount(spark, text, want, valid):
    assert _one(spark, parse_amount, text) == want
    assert _one(spark, amount_is_valid, text) is valid


def test_to_number_keeps_commas_as_bad_text(spark):
    assert _one(spark, to_number, "1,145.00") is None
    assert _one(spark, to_number, "1145.00") == 1145.0


@pytest.mark.parametrize(
    "text,want",
    [
        ("03/11/2020", dt.date(2020, 11, 3)),
        ("3/11/2020", dt.date(2020, 11, 3)),
        ("30/02/2020", None),
        ("3/2/20", None),
        ("2020-11-03", None),
        (None, None),
    ],
)
def test_parse_report_date(spark, text, want):
    assert _one(spark, parse_report_date, text) == want


def test_report_date_validity(spark):
    assert _one(spark, report_date_is_valid, None) is True
    assert _one(spark, report_date_is_valid, "30/02/2020") is False


@pytest.mark.parametrize(
    "text,want",
    [
        ("03/02/2020", dt.date(2020, 2, 3)),
        ("3/2/2020", dt.date(2020, 2, 3)),
        ("03-02-2020", dt.date(2020, 2, 3)),
        ("03 Feb 2020", dt.date(2020, 2, 3)),
        ("3 feb 20", dt.date(2020, 2, 3)),
        ("3/2/20", dt.date(2020, 2, 3)),
        ("31/02/2020", None),
        ("03 Fbr 2020", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_lenient_date(spark, text, want):
    assert _one(spark, parse_lenient_date, text) == want


def test_lenient_dates_are_matched_once_a_row(spark):
    frame = spark.createDataFrame([("3/2/2020\n",)], "v string").select(parse_lenient_date("v").alias("r"))
    plan = frame._jdf.queryExecution().analyzed().toString().lower()
    assert "rlike" not in plan
    assert set(re.findall(r"\$, ([0-9])\)", plan)) == {"0"}
    assert frame.first().r == dt.date(2020, 2, 3)


@pytest.mark.parametrize(
    "text,number,credit",
    [
        ("IN00000010001", 10001, False),
        ("IN00000009999", 9999, True),
        ("IN00000010000", 10000, False),
        ("CN00000000042", 42, True),
        ("CN0000000", None, None),
        ("INXXXXX12a4", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_parse_txn_number(spark, text, number, credit):
    assert _one(spark, lambda c: parse_txn_number(c, FULL), text) == number
    assert _one(spark, lambda c: txn_number_is_valid(c, FULL), text) is (number is not None)
    if number is not None:
        assert _one(spark, lambda c: is_credit_note(c, FULL), number, "bigint") is credit


def test_recodes_and_flags(spark):
    assert _one(spark, lambda c: recode(c, FULL.sales_location_aliases), "118ENT") == "RET118"
    assert _one(spark, lambda c: recode(c, FULL.sales_location_aliases), "118ent") == "118ent"
    assert _one(spark, lambda c: default_currency(c, FULL), None) == "RTGS"
    assert _one(spark, lambda c: default_currency(c, FULL), "USD") == "USD"
    assert _one(spark, lambda c: is_labour(c, FULL), None) is False
    assert _one(spark, lambda c: is_labour(c, FULL), "LAB/001") is True
    assert _one(spark, lambda c: category_rank(c, ("USD", "RTGS")), "RTGS") == 2
    assert _one(spark, day_label, dt.date(2020, 11, 3), "date") == "03"


def test_exact_sum_does_not_depend_on_order(spark):
    values = [0.1, 0.2, 0.3, 1e6 + 0.1, -0.3, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    a = df.repartition(1).agg(exact_sum("v")).first()[0]
    b = df.repartition(5).agg(exact_sum("v")).first()[0]
    assert a == b == pytest.approx(1e6 + 0.4, abs=1e-9)
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v")).first()[0] is None
