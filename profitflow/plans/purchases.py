"""How likely each customer account is to buy in the coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import is_credit_note, month_start


def customer_purchase_forecast(ledger: DataFrame, month: dt.date, cfg: LedgerConfig = FULL) -> DataFrame:
    """(account_number, probability) of a purchase in ``month``, for every account that bought before its first day.

    Each account has its own chance of buying in a month, and these chances follow
    a beta distribution over all accounts.  Its mean and spread are estimated from
    the number of months in which each account bought; an account's probability is
    then its own share of months, drawn towards the mean the more the less accounts
    differ.  Purchases from ``month`` on are dropped first.  Credit notes and
    lines without an account or date take no part; an empty ledger gives no rows.
    """
    bought = ledger.where(F.col("account_number").isNotNull() & ~is_credit_note("txn_number", cfg) & (F.col("sale_date") < F.lit(month)))
    months = bought.select("account_number", month_start("sale_date").alias("month")).distinct()
    accounts = months.groupBy("account_number").agg(F.count(F.lit(1)).alias("active"), F.min("month").alias("since")).checkpoint()
    first, mean, variance = accounts.agg(F.min("since"), F.avg("active"), F.var_pop("active")).first()
    if first is None:
        return accounts.select("account_number", F.lit(0.0).alias("probability"))

    n = (month.year - first.year) * 12 + month.month - first.month
    share = mean / n
    # How alike the months of one account are: 0 if all accounts have the same chance, 1 if each always or never buys.
    even = n * share * (1 - share)
    alike = (variance / even - 1) / (n - 1) if n > 1 and even > 0 else 0.5
    weight = 1 / min(max(alike, 0.01), 0.99) - 1
    return accounts.select("account_number", ((F.col("active") + weight * share) / (n + weight)).alias("probability"))
