"""Customer-level views: name variants, identity clusters, spans, cohorts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import is_credit_note, month_start, sum0
from profitflow.operators.components import connected_components
from profitflow.plans.report import is_customer_header


def account_name_pairs(sales_report: DataFrame, flat_sales: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """(account, name, source) from report customer headers and from the flat export."""
    report = sales_report.where(is_customer_header(cfg)).select(
        F.col("period").alias("account_number"), F.col("sale_date").alias("name"), F.lit(1).alias("source")
    )
    flat = flat_sales.select(
        F.col("customer_number").alias("account_number"), F.col("customer_name").alias("name"), F.lit(2).alias("source")
    )
    return report.unionByName(flat)


def account_name_variants(sales_report: DataFrame, flat_sales: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Accounts that appear under two or more exact names across the two exports."""
    pairs = account_name_pairs(sales_report, flat_sales, cfg).where(
        F.col("account_number").isNotNull() & F.col("name").isNotNull()
    ).distinct()
    g = pairs.groupBy("account_number").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count_distinct("source").cast("int").alias("sources"),
    )
    return g.where(F.size("names") >= 2)


ACCOUNT_NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT period AS account_number, sale_date AS name, 1 AS source FROM sales_report WHERE marker = 'Customer Number:'
  UNION ALL SELECT customer_number, customer_name, 2 FROM flat_sales)
SELECT account_number, list_sort(list_distinct(list(name))) AS names, CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM p WHERE account_number IS NOT NULL AND name IS NOT NULL
GROUP BY account_number HAVING count(DISTINCT name) >= 2
"""


def name_key(c) -> F.Column:
    """A name compared loosely: lower case, trimmed, white-space runs as one space."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def account_identity_clusters(sales_report: DataFrame, flat_sales: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Connected components of the account-name graph, labelled by the smallest account.

    Accounts link to name keys, never to each other directly, so a name shared
    by many accounts adds one edge per account instead of all their pairs.
    Nodes are accounts marked ``a`` and names marked ``n``, so a component's
    smallest node is always an account.
    """
    pairs = account_name_pairs(sales_report, flat_sales, cfg).where(F.col("account_number").isNotNull())
    accounts = pairs.select("account_number").distinct()
    edges = pairs.where(F.col("name").isNotNull()).select(
        F.concat(F.lit("a"), "account_number").alias("account"), F.concat(F.lit("n"), name_key("name")).alias("key")
    )
    found = connected_components(edges, "account", "key").where(F.col("node").startswith("a"))
    named = found.select(F.substring("node", 2, 2**31 - 1).alias("account_number"), F.substring("component", 2, 2**31 - 1).alias("_found"))
    labels = accounts.join(named, "account_number", "left").select(
        "account_number", F.coalesce("_found", "account_number").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("account_number", "cluster_id", "cluster_size")


def customer_purchase_span(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """First and last sale, invoices, credit notes and income per account."""
    rows = ledger.where(F.col("account_number").isNotNull())
    credit = is_credit_note("txn_number", cfg)
    return rows.groupBy("account_number").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count_distinct(F.when(~credit, F.col("txn_number"))).alias("invoices"),
        F.count_distinct(F.when(credit, F.col("txn_number"))).alias("credit_notes"),
        sum0("line_income").alias("income"),
    )


def customer_cohort_retention(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Monthly cohorts of new accounts and how many of them buy in each later month."""
    rows = ledger.where(
        F.col("account_number").isNotNull() & F.col("sale_date").isNotNull() & ~is_credit_note("txn_number", cfg)
    )
    active = rows.select("account_number", month_start("sale_date").alias("month")).distinct()
    cohorts = active.groupBy("account_number").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    g = active.join(cohorts, "account_number").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active")
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    ).cast("int")
    return g.join(sizes, "cohort").select(
        "cohort", "month", months_since.alias("months_since"), "cohort_size", "active"
    )


def customer_monthly_income_change(ledger: DataFrame) -> DataFrame:
    """Each account's monthly income against its previous buying month."""
    rows = ledger.where(F.col("account_number").isNotNull() & F.col("sale_date").isNotNull())
    g = rows.groupBy("account_number", month_start("sale_date").alias("month")).agg(sum0("line_income").alias("income"))
    # One row per buying month of an account: a small window partition.
    w = Window.partitionBy("account_number").orderBy("month")
    out = g.select(
        "account_number",
        "month",
        "income",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("income").over(w).alias("prev_income"),
    )
    return out.withColumn("change", F.col("income") - F.col("prev_income"))


CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT account_number, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
  count(DISTINCT CASE WHEN length(CAST(txn_number AS VARCHAR)) >= 5 THEN txn_number END) AS invoices,
  count(DISTINCT CASE WHEN length(CAST(txn_number AS VARCHAR)) < 5 THEN txn_number END) AS credit_notes,
  coalesce(CAST(sum(CAST(floor(line_income * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS income
FROM ledger_full WHERE account_number IS NOT NULL GROUP BY account_number
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT account_number, date_trunc('month', sale_date)::DATE AS month FROM ledger_full
           WHERE account_number IS NOT NULL AND sale_date IS NOT NULL AND NOT (length(CAST(txn_number AS VARCHAR)) < 5)),
c AS (SELECT account_number, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, a.month, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since, s.cohort_size, count(*) AS active
FROM a JOIN c USING (account_number) JOIN s ON s.cohort = c.cohort
GROUP BY c.cohort, a.month, s.cohort_size
"""

CUSTOMER_MONTHLY_INCOME_CHANGE_SQL = """
WITH g AS (SELECT account_number, date_trunc('month', sale_date)::DATE AS month,
             coalesce(CAST(sum(CAST(floor(line_income * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS income
           FROM ledger_full WHERE account_number IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2)
SELECT account_number, month, income, lag(month) OVER w AS prev_month, lag(income) OVER w AS prev_income,
       income - lag(income) OVER w AS change
FROM g WINDOW w AS (PARTITION BY account_number ORDER BY month)
"""
