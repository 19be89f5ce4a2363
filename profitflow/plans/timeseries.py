"""Daily series: running totals, moving averages, day-on-day changes and rate calendars.

A day is the unit of these series, so the grouped tables hold one row per
calendar day; windows over them are small however large the ledger grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitflow.functions import month_start, parse_report_date, sum0
from profitflow.operators.ranking import money_units, units_to_money


def daily_income(ledger: DataFrame) -> DataFrame:
    """Line income per sale day present (nulls skipped, 0 when all are null)."""
    return ledger.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(sum0("line_income").alias("income"))


def daily_income_running_total(ledger: DataFrame) -> DataFrame:
    """Daily income with its month-to-date running total."""
    d = daily_income(ledger)
    w = (
        Window.partitionBy(month_start("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return d.select("sale_date", "income", units_to_money(F.sum(money_units("income")).over(w)).alias("month_to_date"))


def income_7day_moving_average(ledger: DataFrame) -> DataFrame:
    """Every calendar day of the sales range with its income and 7-day trailing mean."""
    d = daily_income(ledger)
    bounds = d.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = days.join(d, days["day"] == d["sale_date"], "left").select(
        "day", F.coalesce("income", F.lit(0.0)).alias("income")
    )
    # Days are consecutive, so six rows back is six calendar days back.
    w = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    avg = units_to_money(F.sum(money_units("income")).over(w)) / F.count(F.lit(1)).over(w)
    return full.select("day", "income", avg.alias("avg_7d"))


def daily_income_change(ledger: DataFrame) -> DataFrame:
    """Daily income against the previous trading day present."""
    d = daily_income(ledger)
    w = Window.orderBy("sale_date")
    out = d.select(
        "sale_date", "income", F.lag("sale_date").over(w).alias("prev_date"), F.lag("income").over(w).alias("prev_income")
    )
    return out.withColumn("change", F.col("income") - F.col("prev_income"))


def usable_rates(fx_rates: DataFrame) -> DataFrame:
    """Greatest positive rate per parsed date."""
    parsed = fx_rates.select(parse_report_date("rate_date").alias("rate_date"), "fx_rate").where(
        F.col("rate_date").isNotNull() & (F.col("fx_rate") > 0)
    )
    return parsed.groupBy("rate_date").agg(F.max("fx_rate").alias("rate"))


def rates_asof_daily(fx_rates: DataFrame) -> DataFrame:
    """A rate for every calendar day, carrying the last published rate over gaps."""
    rates = usable_rates(fx_rates)
    bounds = rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    joined = days.join(rates, days["day"] == rates["rate_date"], "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        "day",
        F.last("rate_date", ignorenulls=True).over(w).alias("source_date"),
        F.last("rate", ignorenulls=True).over(w).alias("fx_rate"),
    )
    return out.withColumn("carried", F.col("source_date") < F.col("day"))


def fx_rate_jumps(fx_rates: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Day-to-day change of the usable rate; a change above ``threshold`` is a jump."""
    rates = usable_rates(fx_rates)
    w = Window.orderBy("rate_date")
    out = rates.select(
        "rate_date", "rate", F.lag("rate_date").over(w).alias("prev_date"), F.lag("rate").over(w).alias("prev_rate")
    )
    out = out.withColumn("change", F.col("rate") / F.col("prev_rate") - 1)
    return out.withColumn("jump", F.coalesce(F.abs("change") > threshold, F.lit(False)))


DAILY_INCOME_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT sale_date, coalesce(CAST(sum(CAST(floor(line_income * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS income
           FROM ledger_full WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT sale_date, income,
  CAST(sum(CAST(floor(income * 1000000 + 0.5) AS DECIMAL(38, 0))) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 1000000 AS month_to_date
FROM d
"""

INCOME_7DAY_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT sale_date, coalesce(CAST(sum(CAST(floor(line_income * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS income
           FROM ledger_full WHERE sale_date IS NOT NULL GROUP BY sale_date),
days AS (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day FROM d HAVING min(sale_date) IS NOT NULL),
f AS (SELECT day, coalesce(income, 0.0) AS income FROM days LEFT JOIN d ON days.day = d.sale_date)
SELECT day, income,
  CAST(sum(CAST(floor(income * 1000000 + 0.5) AS DECIMAL(38, 0))) OVER w AS DOUBLE) / 1000000 / count(*) OVER w AS avg_7d
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DAILY_INCOME_CHANGE_SQL = """
WITH d AS (SELECT sale_date, coalesce(CAST(sum(CAST(floor(line_income * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS income
           FROM ledger_full WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT sale_date, income, lag(sale_date) OVER w AS prev_date, lag(income) OVER w AS prev_income,
       income - lag(income) OVER w AS change
FROM d WINDOW w AS (ORDER BY sale_date)
"""

_USABLE_RATES_SQL = """
SELECT rate_date, max(fx_rate) AS rate FROM (
  SELECT CASE WHEN regexp_matches(rate_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN try_strptime(rate_date, '%d/%m/%Y')::DATE END AS rate_date, fx_rate FROM fx_rates)
WHERE rate_date IS NOT NULL AND fx_rate > 0 GROUP BY rate_date
"""

RATES_ASOF_DAILY_SQL = f"""
WITH r AS ({_USABLE_RATES_SQL}),
days AS (SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS day FROM r HAVING min(rate_date) IS NOT NULL),
j AS (SELECT day, rate_date, rate FROM days LEFT JOIN r ON days.day = r.rate_date),
s AS (SELECT day, last_value(rate_date IGNORE NULLS) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source_date FROM j)
SELECT s.day, s.source_date, r.rate AS fx_rate, s.source_date < s.day AS carried FROM s JOIN r ON s.source_date = r.rate_date
"""

FX_RATE_JUMPS_SQL = f"""
WITH r AS ({_USABLE_RATES_SQL})
SELECT rate_date, rate, lag(rate_date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate,
       rate / lag(rate) OVER w - 1 AS change, coalesce(abs(rate / lag(rate) OVER w - 1) > 0.05, false) AS jump
FROM r WINDOW w AS (ORDER BY rate_date)
"""
