"""What the falling local currency costs between a sale and the end of its month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import is_credit_note, month_start, sum0
from profitflow.plans.lookups import fx_rates_clean


def month_close_revaluation(ledger: DataFrame, fx_rates: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Local-currency income per month and branch, as booked and at the month's closing rate.

    The closing rate is that of the latest day with a rate above 0, up to the end
    of the month, and the greatest rate of that day.  Credit notes and lines
    without a date or an income take no part.  A month before the first rate has
    no closing rate and no income at close.
    """
    local = ledger.where((F.col("currency") == cfg.local_currency) & F.col("sale_date").isNotNull() & F.col("line_income").isNotNull())
    months = local.where(~is_credit_note("txn_number", cfg)).groupBy(month_start("sale_date").alias("month"), "location").agg(
        sum0("line_income").alias("income"), sum0("sales_amount").alias("amount")
    )
    rates = fx_rates_clean(fx_rates).where("fx_rate > 0 and rate_date is not null").groupBy(month_start("rate_date").alias("month")).agg(
        F.max(F.struct("rate_date", "fx_rate")).alias("close")
    )
    # One row per month and branch, and one per month of rates: a small table.
    so_far = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closed = months.unionByName(rates, allowMissingColumns=True).withColumn("closing_rate", F.max("close").over(so_far)["fx_rate"])
    return closed.where("income is not null").select(
        "month", "location", "closing_rate", "income", F.try_divide("amount", "closing_rate").alias("income_at_close")
    )


MONTH_CLOSE_REVALUATION_SQL = """
WITH rates AS (
  SELECT try_strptime(rate_date, '%d/%m/%Y')::DATE AS day, max(fx_rate) AS rate FROM fx_rates WHERE fx_rate > 0 GROUP BY ALL),
lines AS (
  SELECT date_trunc('month', sale_date)::DATE AS month, location, line_income, sales_amount FROM ledger_full
  WHERE currency = 'RTGS' AND sale_date IS NOT NULL AND line_income IS NOT NULL AND txn_number >= 10000),
closing AS (
  SELECT month, (SELECT arg_max(rate, day) FROM rates WHERE day <= last_day(month)) AS closing_rate
  FROM (SELECT DISTINCT month FROM lines))
SELECT month, location, closing_rate, CAST(sum(CAST(floor(line_income * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000 AS income,
  sum(sales_amount / closing_rate) AS income_at_close
FROM lines JOIN closing USING (month) GROUP BY ALL
"""
