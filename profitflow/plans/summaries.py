"""Reports over a finished ledger: totals, breakdowns, rankings and audits.

Every function takes the ledger DataFrame and returns a small DataFrame.
Sums skip nulls and are 0 when nothing is left; they are exact over values
rounded to 1e-6 (see ``exact_sum``).  Rankings over dimensions bounded by
the business (currencies, branches, salespeople) rank the grouped rows in
one window; rankings over accounts or products use ``global_rank``, which
never gathers the rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import (
    category_rank,
    day_label,
    is_credit_note,
    is_labour,
    month_start,
    sum0,
)
from profitflow.operators import duplicate_rows
from profitflow.operators.ranking import global_rank, money_units, units_to_money


def sql_sum0(expr: str) -> str:
    """SQL text of ``sum0``: exact sum over 1e-6 units, 0 when all are null."""
    return (
        f"coalesce(CAST(sum(CAST(floor(({expr}) * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0)"
    )


def _ranked_small(grouped: DataFrame, measure: str, key: str, rank_col: str = "rank") -> DataFrame:
    """Rank the rows of a small grouped table: measure descending, key ascending."""
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return grouped.withColumn(rank_col, F.row_number().over(w).cast("int"))


def _rank_sql(measure: str, key: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {measure} DESC, {key} ASC) AS INTEGER)"


# -- totals -----------------------------------------------------------------

def total_income(ledger: DataFrame) -> DataFrame:
    """Grand total of line income in USD; 0 for an empty ledger."""
    return ledger.agg(sum0("line_income").alias("total_income"))


TOTAL_INCOME_SQL = f"SELECT {sql_sum0('line_income')} AS total_income FROM ledger_full"


def total_gross_profit(ledger: DataFrame) -> DataFrame:
    """Grand total of gross profit; credit notes add 0, lines without cost nothing."""
    return ledger.agg(sum0("gross_profit").alias("total_gross_profit"))


TOTAL_GROSS_PROFIT_SQL = f"SELECT {sql_sum0('gross_profit')} AS total_gross_profit FROM ledger_full"


# -- breakdowns -------------------------------------------------------------

def income_by_currency_full(ledger: DataFrame) -> DataFrame:
    """Line income per currency present, largest first (``rank``)."""
    g = ledger.groupBy("currency").agg(sum0("line_income").alias("income"))
    return _ranked_small(g, "income", "currency")


INCOME_BY_CURRENCY_FULL_SQL = f"""
SELECT currency, income, {_rank_sql('income', 'currency')} AS rank
FROM (SELECT currency, {sql_sum0('line_income')} AS income FROM ledger_full GROUP BY currency)
"""


def _by_key_ranked(ledger: DataFrame, key: str, measure: str, out: str) -> DataFrame:
    g = ledger.where(F.col(key).isNotNull()).groupBy(key).agg(sum0(measure).alias(out))
    return _ranked_small(g, out, key)


def _by_key_ranked_sql(key: str, measure: str, out: str) -> str:
    return f"""
SELECT {key}, {out}, {_rank_sql(out, key)} AS rank
FROM (SELECT {key}, {sql_sum0(measure)} AS {out} FROM ledger_full WHERE {key} IS NOT NULL GROUP BY {key})
"""


def income_by_location_full(ledger: DataFrame) -> DataFrame:
    """Line income per branch as stored, null branch left out, largest first."""
    return _by_key_ranked(ledger, "location", "line_income", "income")


INCOME_BY_LOCATION_FULL_SQL = _by_key_ranked_sql("location", "line_income", "income")


def income_by_salesperson(ledger: DataFrame) -> DataFrame:
    """Line income per salesperson, null left out, largest first."""
    return _by_key_ranked(ledger, "salesperson", "line_income", "income")


INCOME_BY_SALESPERSON_SQL = _by_key_ranked_sql("salesperson", "line_income", "income")


def profit_by_location(ledger: DataFrame) -> DataFrame:
    """Gross profit per branch with its rank (ranked and key-ordered listings alike)."""
    return _by_key_ranked(ledger, "location", "gross_profit", "gross_profit")


PROFIT_BY_LOCATION_SQL = _by_key_ranked_sql("location", "gross_profit", "gross_profit")


def lines_by_location(ledger: DataFrame) -> DataFrame:
    """Ledger lines per branch (lines, not distinct transactions)."""
    return ledger.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("line_count")
    )


LINES_BY_LOCATION_SQL = (
    "SELECT location, count(*) AS line_count FROM ledger_full WHERE location IS NOT NULL GROUP BY location"
)


def income_by_day(ledger: DataFrame) -> DataFrame:
    """Line income per sale day present, labelled with the two-digit day of month."""
    return (
        ledger.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(sum0("line_income").alias("income"))
        .select("sale_date", day_label("sale_date").alias("day_label"), "income")
    )


INCOME_BY_DAY_SQL = f"""
SELECT sale_date, strftime(sale_date, '%d') AS day_label, {sql_sum0('line_income')} AS income
FROM ledger_full WHERE sale_date IS NOT NULL GROUP BY sale_date
"""


def vat_by_currency(ledger: DataFrame) -> DataFrame:
    """VAT per currency, in that currency's own unit, never added across currencies."""
    return ledger.groupBy("currency").agg(sum0("vat").alias("vat"), F.count(F.lit(1)).alias("lines"))


VAT_BY_CURRENCY_SQL = f"SELECT currency, {sql_sum0('vat')} AS vat, count(*) AS lines FROM ledger_full GROUP BY currency"


def credit_note_summary(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Per branch: credit-note lines, the income they take back and their local returns."""
    credit = ledger.where(is_credit_note("txn_number", cfg) & F.col("location").isNotNull())
    return credit.groupBy("location").agg(
        F.count(F.lit(1)).alias("lines"),
        sum0("line_income").alias("credit_income"),
        sum0("sales_returns").alias("returns"),
    )


CREDIT_NOTE_SUMMARY_SQL = f"""
SELECT location, count(*) AS lines, {sql_sum0('line_income')} AS credit_income, {sql_sum0('sales_returns')} AS returns
FROM ledger_full
WHERE length(CAST(txn_number AS VARCHAR)) < 5 AND location IS NOT NULL
GROUP BY location
"""


def income_by_month_location(ledger: DataFrame) -> DataFrame:
    """Monthly income, gross profit and line count per branch."""
    rows = ledger.where(F.col("sale_date").isNotNull() & F.col("location").isNotNull())
    return rows.groupBy(month_start("sale_date").alias("month"), "location").agg(
        sum0("line_income").alias("income"),
        sum0("gross_profit").alias("gross_profit"),
        F.count(F.lit(1)).alias("lines"),
    )


INCOME_BY_MONTH_LOCATION_SQL = f"""
SELECT date_trunc('month', sale_date)::DATE AS month, location,
       {sql_sum0('line_income')} AS income, {sql_sum0('gross_profit')} AS gross_profit, count(*) AS lines
FROM ledger_full WHERE sale_date IS NOT NULL AND location IS NOT NULL
GROUP BY 1, 2
"""


def income_rollup_location_currency(ledger: DataFrame) -> DataFrame:
    """Income per (branch, currency), per branch and in total, in one result."""
    rows = ledger.where(F.col("location").isNotNull())
    g = rows.rollup("location", "currency").agg(
        sum0("line_income").alias("income"), F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "location").otherwise("total")
    levels = g.select(level.alias("level"), "location", "currency", "income", "lines")
    # A rollup of no lines has no rows; an empty total keeps the grand total in the result.
    nothing = ledger.sparkSession.sql(
        "SELECT 'total' AS level, CAST(null AS string) AS location, CAST(null AS string) AS currency, 0D AS income, 0L AS lines"
    )
    together = levels.unionByName(nothing).groupBy("level", "location", "currency")
    return together.agg(F.sum("income").alias("income"), F.sum("lines").alias("lines"))


INCOME_ROLLUP_LOCATION_CURRENCY_SQL = f"""
SELECT CASE grouping(location, currency) WHEN 0 THEN 'detail' WHEN 1 THEN 'location' ELSE 'total' END AS level,
       location, currency, {sql_sum0('line_income')} AS income, count(*) AS lines
FROM ledger_full WHERE location IS NOT NULL
GROUP BY ROLLUP (location, currency)
"""


def income_pivot_location_month(ledger: DataFrame, year: int = 2020) -> DataFrame:
    """One row per branch with a column per month of ``year`` and an all-dates total.

    Twelve conditional sums in one aggregation: a single pass, no pivot
    pre-scan for the column values.
    """
    rows = ledger.where(F.col("location").isNotNull())
    in_year = F.year("sale_date") == year
    months = [
        sum0(F.when(in_year & (F.month("sale_date") == m), F.col("line_income"))).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return rows.groupBy("location").agg(*months, sum0("line_income").alias("total"))


INCOME_PIVOT_LOCATION_MONTH_SQL = (
    "SELECT location, "
    + ", ".join(
        sql_sum0(f"CASE WHEN year(sale_date) = 2020 AND month(sale_date) = {m} THEN line_income END") + f" AS m{m:02d}"
        for m in range(1, 13)
    )
    + f", {sql_sum0('line_income')} AS total FROM ledger_full WHERE location IS NOT NULL GROUP BY location"
)


def income_share_by_location(ledger: DataFrame) -> DataFrame:
    """Each branch's share of the line income of all branches."""
    g = ledger.where(F.col("location").isNotNull()).groupBy("location").agg(sum0("line_income").alias("income"))
    # One row per branch: the total over all of them is a tiny window.
    total = units_to_money(F.sum(money_units("income")).over(Window.partitionBy()))
    return g.select("location", "income", F.try_divide(F.col("income"), total).alias("share"))


INCOME_SHARE_BY_LOCATION_SQL = f"""
WITH g AS (SELECT location, {sql_sum0('line_income')} AS income FROM ledger_full WHERE location IS NOT NULL GROUP BY location),
t AS (SELECT {sql_sum0('income')} AS total FROM g)
SELECT location, income, income / nullif(total, 0) AS share FROM g, t
"""


def labour_income_share(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Per branch, line income from labour (services) and from goods."""
    labour = is_labour("product_id", cfg)
    g = ledger.where(F.col("location").isNotNull()).groupBy("location").agg(
        sum0(F.when(labour, F.col("line_income"))).alias("labour_income"),
        sum0(F.when(~labour, F.col("line_income"))).alias("goods_income"),
    )
    return g.withColumn(
        "labour_share", F.try_divide(F.col("labour_income"), F.col("labour_income") + F.col("goods_income"))
    )


LABOUR_INCOME_SHARE_SQL = f"""
SELECT location, labour_income, goods_income, labour_income / nullif(labour_income + goods_income, 0) AS labour_share
FROM (
  SELECT location,
    {sql_sum0("CASE WHEN coalesce(starts_with(product_id, 'LAB'), false) THEN line_income END")} AS labour_income,
    {sql_sum0("CASE WHEN NOT coalesce(starts_with(product_id, 'LAB'), false) THEN line_income END")} AS goods_income
  FROM ledger_full WHERE location IS NOT NULL GROUP BY location)
"""


def usd_share_by_location(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Per branch, the income paid in USD, its share, and the number of USD invoices."""
    usd = F.col("currency") == cfg.usd
    g = ledger.where(F.col("location").isNotNull()).groupBy("location").agg(
        sum0(F.when(usd, F.col("line_income"))).alias("usd_income"),
        sum0("line_income").alias("income"),
        F.count_distinct(F.when(usd, F.col("txn_number"))).alias("usd_invoices"),
    )
    return g.select(
        "location", "usd_income", "income", F.try_divide(F.col("usd_income"), F.col("income")).alias("usd_share"),
        "usd_invoices",
    )


USD_SHARE_BY_LOCATION_SQL = f"""
SELECT location, usd_income, income, usd_income / nullif(income, 0) AS usd_share, usd_invoices
FROM (
  SELECT location,
    {sql_sum0("CASE WHEN currency = 'USD' THEN line_income END")} AS usd_income,
    {sql_sum0('line_income')} AS income,
    count(DISTINCT CASE WHEN currency = 'USD' THEN txn_number END) AS usd_invoices
  FROM ledger_full WHERE location IS NOT NULL GROUP BY location)
"""


def salesperson_credit_rate(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Share of each salesperson's lines that are credit notes."""
    rows = ledger.where(F.col("salesperson").isNotNull() & F.col("txn_number").isNotNull())
    credit = is_credit_note("txn_number", cfg)
    g = rows.groupBy("salesperson").agg(
        F.count(F.when(~credit, F.lit(1))).alias("invoice_lines"),
        F.count(F.when(credit, F.lit(1))).alias("credit_lines"),
    )
    return g.withColumn("credit_share", F.col("credit_lines") / (F.col("invoice_lines") + F.col("credit_lines")))


SALESPERSON_CREDIT_RATE_SQL = """
SELECT salesperson, invoice_lines, credit_lines, CAST(credit_lines AS DOUBLE) / (invoice_lines + credit_lines) AS credit_share
FROM (
  SELECT salesperson,
    count(CASE WHEN length(CAST(txn_number AS VARCHAR)) >= 5 THEN 1 END) AS invoice_lines,
    count(CASE WHEN length(CAST(txn_number AS VARCHAR)) < 5 THEN 1 END) AS credit_lines
  FROM ledger_full WHERE salesperson IS NOT NULL AND txn_number IS NOT NULL GROUP BY salesperson)
"""


def product_margin(ledger: DataFrame) -> DataFrame:
    """Per product: lines, income, cost (once per line), gross profit and margin."""
    g = ledger.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        sum0("line_income").alias("income"),
        sum0("real_cost").alias("cost"),
        sum0("gross_profit").alias("gross_profit"),
    )
    return g.withColumn("margin", F.try_divide(F.col("gross_profit"), F.col("income")))


PRODUCT_MARGIN_SQL = f"""
SELECT product_id, lines, income, cost, gross_profit, gross_profit / nullif(income, 0) AS margin
FROM (
  SELECT product_id, count(*) AS lines, {sql_sum0('line_income')} AS income, {sql_sum0('real_cost')} AS cost,
         {sql_sum0('gross_profit')} AS gross_profit
  FROM ledger_full WHERE product_id IS NOT NULL GROUP BY product_id)
"""


# -- rankings over unbounded dimensions --------------------------------------

def _top_n(grouped: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    # orderBy + limit plans a TakeOrderedAndProject: each task keeps its own
    # top n and only those rows reach the final merge.
    top = grouped.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(key).asc())).cast("int"))


def top_customers_by_income(ledger: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most line income, walk-in counter sales included."""
    g = ledger.where(F.col("account_number").isNotNull()).groupBy("account_number").agg(
        sum0("line_income").alias("income")
    )
    return _top_n(g, "income", "account_number", n).select("rank", "account_number", "income")


TOP_CUSTOMERS_BY_INCOME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY income DESC, account_number) AS INTEGER) AS rank, account_number, income
FROM (SELECT account_number, {sql_sum0('line_income')} AS income FROM ledger_full WHERE account_number IS NOT NULL GROUP BY account_number)
QUALIFY rank <= 20
"""


def top_products_by_profit(ledger: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products earning the most gross profit."""
    g = ledger.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        sum0("gross_profit").alias("gross_profit")
    )
    return _top_n(g, "gross_profit", "product_id", n).select("rank", "product_id", "gross_profit")


TOP_PRODUCTS_BY_PROFIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gross_profit DESC, product_id) AS INTEGER) AS rank, product_id, gross_profit
FROM (SELECT product_id, {sql_sum0('gross_profit')} AS gross_profit FROM ledger_full WHERE product_id IS NOT NULL GROUP BY product_id)
QUALIFY rank <= 20
"""


def top_salespeople_by_month(ledger: DataFrame, n: int = 3) -> DataFrame:
    """Per month, the ``n`` salespeople with the most line income."""
    rows = ledger.where(F.col("sale_date").isNotNull() & F.col("salesperson").isNotNull())
    g = rows.groupBy(month_start("sale_date").alias("month"), "salesperson").agg(sum0("line_income").alias("income"))
    # A month holds one row per salesperson: a small window partition.
    w = Window.partitionBy("month").orderBy(F.col("income").desc(), F.col("salesperson").asc())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("month", "rank", "salesperson", "income")


TOP_SALESPEOPLE_BY_MONTH_SQL = f"""
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY income DESC, salesperson) AS INTEGER) AS rank, salesperson, income
FROM (SELECT date_trunc('month', sale_date)::DATE AS month, salesperson, {sql_sum0('line_income')} AS income
      FROM ledger_full WHERE sale_date IS NOT NULL AND salesperson IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3
"""


def customer_abc_class(ledger: DataFrame) -> DataFrame:
    """Class A/B/C by the cumulative income share of the accounts ahead of each one."""
    g = ledger.where(F.col("account_number").isNotNull()).groupBy("account_number").agg(
        sum0("line_income").alias("income")
    )
    ranked = global_rank(
        g, [F.col("income").desc(), F.col("account_number").asc()], value="income", total_col="_total"
    )
    total = F.col("_total")
    cls = (
        F.when(total <= 0, F.lit("C"))
        .when(F.col("before") < total * 0.8, F.lit("A"))
        .when(F.col("before") < total * 0.95, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select("account_number", "income", "rank", cls.alias("class"))


CUSTOMER_ABC_CLASS_SQL = f"""
WITH g AS (SELECT account_number, {sql_sum0('line_income')} AS income FROM ledger_full WHERE account_number IS NOT NULL GROUP BY account_number),
o AS (SELECT account_number, income,
        row_number() OVER (ORDER BY income DESC, account_number) AS rank,
        coalesce(CAST(sum(CAST(floor(income * 1000000 + 0.5) AS DECIMAL(38, 0))) OVER (ORDER BY income DESC, account_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE) / 1000000, 0.0) AS before
      FROM g),
t AS (SELECT {sql_sum0('income')} AS total FROM g)
SELECT account_number, income, rank,
  CASE WHEN total <= 0 THEN 'C' WHEN before < total * 0.8 THEN 'A' WHEN before < total * 0.95 THEN 'B' ELSE 'C' END AS class
FROM o, t
"""


# -- audits -----------------------------------------------------------------

def ledger_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Rows repeated in every column, n - 1 copies per group; a distinct ledger gives none."""
    return duplicate_rows(ledger)


def lines_without_cost(ledger: DataFrame) -> DataFrame:
    """Ledger lines with no cost: unlisted product or a blank winning cost row."""
    return ledger.where(F.col("real_cost").isNull())


LINES_WITHOUT_COST_SQL = "SELECT * FROM ledger_full WHERE real_cost IS NULL"


def missing_costs_full(ledger: DataFrame) -> DataFrame:
    """Lines without a cost per non-null product id, for procurement follow-up."""
    rows = ledger.where(F.col("real_cost").isNull() & F.col("product_id").isNotNull())
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


MISSING_COSTS_FULL_SQL = """
SELECT product_id, count(*) AS line_count FROM ledger_full
WHERE real_cost IS NULL AND product_id IS NOT NULL GROUP BY product_id
"""


def usd_invoice_reconciliation(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Per USD invoice: register amount net of VAT against the income shared to its lines."""
    rows = ledger.where((F.col("currency") == cfg.usd) & F.col("txn_number").isNotNull())
    g = rows.groupBy("txn_number").agg(
        (F.max("usd_amount") / F.lit(cfg.vat_factor)).alias("register_net"),
        sum0("line_income").alias("allocated"),
        F.count(F.lit(1)).alias("lines"),
    )
    return g.select(
        "txn_number", "register_net", "allocated", (F.col("register_net") - F.col("allocated")).alias("shortfall"),
        "lines",
    )


USD_INVOICE_RECONCILIATION_SQL = f"""
SELECT txn_number, register_net, allocated, register_net - allocated AS shortfall, lines
FROM (SELECT txn_number, max(usd_amount) / 1.145::DOUBLE AS register_net, {sql_sum0('line_income')} AS allocated, count(*) AS lines
      FROM ledger_full WHERE currency = 'USD' AND txn_number IS NOT NULL GROUP BY txn_number)
"""


# -- basic-profile reports ----------------------------------------------------

def income_by_currency_basic(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Line income per currency of the basic ledger, with the fixed currency order."""
    g = ledger.groupBy("currency").agg(sum0("line_income").alias("income"))
    return g.withColumn("currency_rank", category_rank("currency", cfg.currency_levels))


INCOME_BY_CURRENCY_BASIC_SQL = f"""
SELECT currency, {sql_sum0('line_income')} AS income,
       CAST(CASE currency WHEN 'USD' THEN 1 WHEN 'RTGS' THEN 2 END AS INTEGER) AS currency_rank
FROM ledger_basic GROUP BY currency
"""


def income_by_location_basic(ledger: DataFrame) -> DataFrame:
    """Line income per branch of the basic ledger; lines without a branch are one group."""
    return ledger.groupBy("location").agg(sum0("line_income").alias("income"))


INCOME_BY_LOCATION_BASIC_SQL = f"SELECT location, {sql_sum0('line_income')} AS income FROM ledger_basic GROUP BY location"


def transactions_by_currency(ledger: DataFrame) -> DataFrame:
    """Exact distinct transactions per currency; a null number counts as one more value."""
    return ledger.groupBy("currency").agg(
        (
            F.count_distinct("txn_number") + F.max(F.col("txn_number").isNull().cast("long"))
        ).alias("transactions")
    )


TRANSACTIONS_BY_CURRENCY_SQL = """
SELECT currency, count(DISTINCT txn_number) + max(CASE WHEN txn_number IS NULL THEN 1 ELSE 0 END) AS transactions
FROM ledger_basic GROUP BY currency
"""


def missing_costs_basic(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Basic-ledger lines without a cost per product, labour excluded; null id is a group."""
    rows = ledger.where(F.col("real_cost").isNull() & ~is_labour("product_id", cfg))
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


MISSING_COSTS_BASIC_SQL = """
SELECT product_id, count(*) AS line_count FROM ledger_basic
WHERE real_cost IS NULL AND NOT coalesce(starts_with(product_id, 'LAB'), false) GROUP BY product_id
"""




# -- further month-end views ----------------------------------------------------

def vat_by_month_currency(ledger: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """VAT per month and currency, in that currency's unit: the figures of a monthly VAT return.

    ``vat`` is charged on sales; ``credited_vat`` is given back on credit notes and
    negative.  A credit note in local currency has its value in ``sales_returns``.
    """
    rows, credit = ledger.where(F.col("sale_date").isNotNull()), is_credit_note("txn_number", cfg)
    returned = F.when(F.col("currency") == cfg.usd, F.col("vat")).otherwise(-F.col("sales_returns") * F.lit(cfg.vat_factor) + F.col("sales_returns"))
    return rows.groupBy(month_start("sale_date").alias("month"), "currency").agg(
        sum0(F.when(~credit, F.col("vat"))).alias("vat"), sum0(F.when(credit, returned)).alias("credited_vat"),
        F.count(F.lit(1)).alias("lines"),
    )


VAT_BY_MONTH_CURRENCY_SQL = f"""
SELECT date_trunc('month', sale_date)::DATE AS month, currency,
       {sql_sum0('CASE WHEN length(CAST(txn_number AS VARCHAR)) >= 5 THEN vat END')} AS vat,
       {sql_sum0("CASE WHEN length(CAST(txn_number AS VARCHAR)) >= 5 THEN NULL WHEN currency = 'USD' THEN vat ELSE -sales_returns * 1.145::DOUBLE + sales_returns END")} AS credited_vat,
       count(*) AS lines
FROM ledger_full WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""


def gross_margin_by_salesperson(ledger: DataFrame) -> DataFrame:
    """Gross profit, income and margin per salesperson and month, for commission on profit."""
    rows = ledger.where(F.col("sale_date").isNotNull() & F.col("salesperson").isNotNull())
    g = rows.groupBy(month_start("sale_date").alias("month"), "salesperson").agg(
        sum0("line_income").alias("income"), sum0("gross_profit").alias("gross_profit"), F.count(F.lit(1)).alias("lines")
    )
    return g.withColumn("margin", F.try_divide(F.col("gross_profit"), F.col("income")))


GROSS_MARGIN_BY_SALESPERSON_SQL = f"""
SELECT month, salesperson, income, gross_profit, lines, gross_profit / nullif(income, 0) AS margin FROM (
  SELECT date_trunc('month', sale_date)::DATE AS month, salesperson, {sql_sum0('line_income')} AS income,
         {sql_sum0('gross_profit')} AS gross_profit, count(*) AS lines
  FROM ledger_full WHERE sale_date IS NOT NULL AND salesperson IS NOT NULL GROUP BY 1, 2)
"""
