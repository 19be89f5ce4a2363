"""Approximate jobs against exact answers, and model jobs against held-out data."""

import math
import os

import pytest
from pyspark.sql import functions as F

from profitflow import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def ledger(spark, base):
    df = jobs.full_ledger(spark, base).persist()
    yield df
    df.unpersist()


def test_approx_customers_within_five_percent(spark, base, ledger):
    approx = {r.month: r.approx_customers for r in jobs.approx_customers_by_month(spark, base).collect()}
    exact = (
        ledger.where(F.col("sale_date").isNotNull() & F.col("account_number").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("m"))
        .agg(F.count_distinct("account_number").alias("n"))
        .collect()
    )
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[r.m] - r.n) <= 0.05 * r.n


def test_approx_transactions_within_five_percent(spark, base):
    approx = {r.currency: r.approx_transactions for r in jobs.approx_transactions_by_currency(spark, base).collect()}
    exact = {r.currency: r.transactions for r in jobs.transactions_by_currency(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, base, ledger):
    got = {r.location: r for r in jobs.approx_line_income_quantiles(spark, base).collect()}
    rows = ledger.where(F.col("location").isNotNull() & F.col("line_income").isNotNull())
    values = rows.groupBy("location").agg(F.array_sort(F.collect_list("line_income")).alias("v")).collect()
    assert len(values) == len(got)
    for r in values:
        v, n = r.v, len(r.v)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= getattr(got[r.location], name) <= v[hi - 1]


def test_heavy_hitters_bounds(spark, base, ledger):
    n = ledger.count()
    got = {r.product_id: r.est_lines for r in jobs.heavy_hitter_products(spark, base).collect()}
    exact = {r.product_id: r["count"] for r in ledger.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n


def test_forecast_beats_naive_november_mean(spark, base, ledger):
    forecast = jobs.daily_income_forecast(spark, base)
    assert forecast.count() == 31 and forecast.where(F.col("forecast") < 0).count() == 0
    daily = ledger.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(F.sum("line_income").alias("inc"))
    nov = daily.where(F.col("sale_date").between("2020-11-01", "2020-11-30")).agg(F.avg("inc")).first()[0]
    dec = daily.where(F.col("sale_date").between("2020-12-01", "2020-12-31"))
    j = dec.join(forecast, dec.sale_date == forecast.day)
    r = j.agg(
        F.avg(F.abs(F.col("forecast") - F.col("inc"))).alias("model"), F.avg(F.abs(F.lit(nov) - F.col("inc"))).alias("naive")
    ).first()
    assert r.model <= 1.1 * r.naive


def test_anomaly_scores_cover_every_line(spark, base, ledger):
    scored = jobs.sales_line_anomaly_scores(spark, base)
    assert scored.count() == ledger.count()
    assert scored.where(F.col("anomaly_score") < 0).count() == 0


def test_segments_cover_every_account(spark, base, ledger):
    seg = jobs.customer_segments_kmeans(spark, base)
    accounts = ledger.where(F.col("account_number").isNotNull()).select("account_number").distinct().count()
    assert seg.count() == accounts
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
