"""The three lookups of the ledgers: USD register, daily rates and product costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import parse_amount, parse_lenient_date, parse_report_date, recode, to_number
from profitflow.operators import keep_first


def usd_register_clean(usd_invoices: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """First register row per invoice number (register order: file, then line).

    Amounts lose their commas and parse as numbers (bad text null), the
    register's branch aliases are recoded, and every row is tagged USD.  A null
    invoice number is one value of its own.
    """
    first = keep_first(usd_invoices, ["inv_num"], ["register_file", "line_no"])
    return first.select(
        "inv_num",
        "inv_date",
        recode("location", cfg.register_location_aliases).alias("location"),
        "acc_num",
        parse_amount("usd").alias("usd_amount"),
        F.lit(cfg.usd).alias("currency"),
    )


def usd_register_basic(usd_invoices: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Register rows of the basic profile: distinct (number, amount) pairs.

    The amount is read without removing commas (``1,145.00`` is null).  Rows
    that differ only in the columns the ledger drops collapse; an invoice
    number with several amounts keeps them all and fans its lines out.
    """
    return usd_invoices.select(
        "inv_num", to_number("usd").alias("usd_amount"), F.lit(cfg.usd).alias("currency")
    ).distinct()


def fx_rates_clean(fx_rates: DataFrame) -> DataFrame:
    """Distinct (date, rate) pairs; a day with two rates keeps both, zero and null rates stay."""
    return fx_rates.select(parse_report_date("rate_date").alias("rate_date"), "fx_rate").distinct()


def fx_rates_basic(fx_rates: DataFrame) -> DataFrame:
    """Rate list of the basic profile, dates parsed leniently."""
    return fx_rates.select(parse_lenient_date("rate_date").alias("rate_date"), "fx_rate").distinct()


def current_product_costs(product_costs: DataFrame) -> DataFrame:
    """One current cost per exact product id: the row with the greatest line_no wins.

    The winner's cost is taken even when blank.  ``versions`` counts the
    product's rows.
    """
    # max_by keeps the value of the greatest line_no even when it is null, and
    # is a partial aggregate, so a product with many versions is reduced
    # map-side before the shuffle.
    return product_costs.groupBy("product_id").agg(
        F.max_by("real_cost", "line_no").alias("real_cost"),
        F.count(F.lit(1)).alias("versions"),
    )


def product_costs_basic(product_costs: DataFrame) -> DataFrame:
    """Cost rows of the basic profile: distinct (product, cost) pairs, which fan out."""
    return product_costs.select("product_id", "real_cost").distinct()
