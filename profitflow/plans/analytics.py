"""Approximate and market-basket views over the ledgers.

The approximate ones use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles): each task builds
a small sketch of its rows and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import is_credit_note, month_start

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Products the frequency sketch tracks; its error is at most 3.5 lines in this many.
TRACKED_PRODUCTS = 16_384


def approx_customers_by_month(ledger: DataFrame) -> DataFrame:
    """Approximate distinct buying accounts per month."""
    rows = ledger.where(F.col("sale_date").isNotNull() & F.col("account_number").isNotNull())
    return rows.groupBy(month_start("sale_date").alias("month")).agg(
        F.approx_count_distinct("account_number", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_line_income_quantiles(ledger: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line income per branch."""
    rows = ledger.where(F.col("location").isNotNull() & F.col("line_income").isNotNull())
    q = F.percentile_approx("line_income", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = rows.groupBy("location").agg(q.alias("_q"))
    return g.select("location", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_transactions_by_currency(ledger: DataFrame) -> DataFrame:
    """Approximate distinct transactions per currency; a null number is one more value."""
    return ledger.groupBy("currency").agg(
        (
            F.approx_count_distinct("txn_number", DISTINCT_RSD) + F.max(F.col("txn_number").isNull().cast("long"))
        ).cast("double").alias("approx_transactions")
    )


def heavy_hitter_products(ledger: DataFrame, support: float = 0.0075) -> DataFrame:
    """Products on at least ``support`` of all ledger lines, with their estimated line counts.

    One pass: each task keeps a mergeable sketch of its most frequent products
    and its number of lines, and only those are shuffled.  Counts are exact
    while there are fewer products than the sketch tracks, and off by less than
    0.1% of all lines beyond that, so the default threshold (0.75%) returns every
    product on 1% of the lines and none below 0.5%.
    """
    most = F.call_function("approx_top_k", F.col("product_id"), F.lit(int(1 / support) + 2), F.lit(TRACKED_PRODUCTS))
    found = ledger.agg(most.alias("_most"), F.count(F.lit(1)).alias("_lines"))
    return (
        found.select("_lines", F.inline("_most").alias("product_id", "_count"))
        .where(F.col("product_id").isNotNull() & (F.col("_count") >= F.col("_lines") * support))
        .select("product_id", F.col("_count").cast("double").alias("est_lines"))
    )


def product_pairs_on_invoices(ledger: DataFrame, min_invoices: int = 3, cfg: LedgerConfig = FULL) -> DataFrame:
    """Pairs of distinct products bought together on at least ``min_invoices`` invoices.

    A pair can only reach the threshold when each of its products does, so
    products on fewer invoices are dropped before the products of an invoice
    are paired (the a-priori rule).  Invoice baskets are distinct
    (invoice, product) rows; credit notes are left out.
    """
    basket = (
        ledger.where(F.col("product_id").isNotNull() & F.col("txn_number").isNotNull() & ~is_credit_note("txn_number", cfg))
        .select("txn_number", "product_id")
        .distinct()
    )
    frequent = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_invoices)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("txn_number", F.col("product_id").alias("product_a"))
    b = kept.select("txn_number", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "txn_number").where(F.col("product_a") < F.col("product_b"))
    g = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
    return g.where(F.col("invoices") >= min_invoices)


PRODUCT_PAIRS_ON_INVOICES_SQL = """
WITH b AS (SELECT DISTINCT txn_number, product_id FROM ledger_full
           WHERE product_id IS NOT NULL AND txn_number IS NOT NULL AND length(CAST(txn_number AS VARCHAR)) >= 5)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS invoices
FROM b x JOIN b y ON x.txn_number = y.txn_number AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS DOUBLE) AS est_lines FROM ledger_full
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM ledger_full)
"""
