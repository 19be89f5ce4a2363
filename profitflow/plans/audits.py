"""Audits of the raw inputs: repeated rows, conflicting lookups, unmatched keys.

Each finds a data problem that changes ledger numbers silently, so it can be
fixed at the source before a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitflow.config import BASIC, FULL, LedgerConfig
from profitflow.functions import (
    blank_to_null,
    is_credit_note,
    parse_amount,
    parse_lenient_date,
    parse_report_date,
    parse_txn_number,
    sum0,
)
from profitflow.operators import duplicate_rows
from profitflow.operators.ranking import number_within
from profitflow.plans.ledger_basic import FLAT_LINE_COLUMNS
from profitflow.plans.ledger_full import LEDGER_FULL_COLUMNS, full_lines, usd_invoice_totals
from profitflow.plans.lookups import fx_rates_clean
from profitflow.plans.report import is_detail_row
from profitflow.plans.sqltext import sql_amount, sql_lenient_date, sql_report_date, sql_txn


def flat_sales_duplicate_rows(flat_sales: DataFrame) -> DataFrame:
    """Repeated raw lines of the flat export (all columns but the export file and time)."""
    return duplicate_rows(flat_sales.select(*FLAT_LINE_COLUMNS))


def rate_conflicts(fx_rates: DataFrame) -> DataFrame:
    """Days with two or more distinct rates; every sales line of such a day is duplicated."""
    parsed = fx_rates.select(parse_report_date("rate_date").alias("rate_date"), "fx_rate").where(
        F.col("rate_date").isNotNull()
    )
    g = parsed.groupBy("rate_date").agg(
        F.array_sort(F.collect_set("fx_rate")).alias("rates"), F.count(F.lit(1)).alias("entries")
    )
    return g.where(F.size("rates") >= 2)


RATE_CONFLICTS_SQL = """
SELECT rate_date, list_sort(list_distinct(list(fx_rate) FILTER (WHERE fx_rate IS NOT NULL))) AS rates, count(*) AS entries
FROM (SELECT CASE WHEN regexp_matches(rate_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                  THEN try_strptime(rate_date, '%d/%m/%Y')::DATE END AS rate_date, fx_rate FROM fx_rates)
WHERE rate_date IS NOT NULL
GROUP BY rate_date
HAVING count(DISTINCT fx_rate) >= 2
"""


def rate_gap_days(sales_report: DataFrame, usd_invoices: DataFrame, fx_rates: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Calendar days of the sales period without a published rate, with the sales that wait for one.

    A rate of zero or null is none.  Days without sales are listed too.  Lines
    wait for the day's rate if they are in local currency or are credit notes;
    a USD invoice is worth what the register says.  No sales, no rows.
    """
    lines = full_lines(sales_report, cfg)
    usd = usd_invoice_totals(lines, usd_invoices, ["txn_number"], cfg).select("txn_number", F.lit(True).alias("_usd"))
    dated = lines.where("_kept").join(usd, "txn_number", "left").where("sale_date is not null")
    waits = F.col("_usd").isNull() | is_credit_note("txn_number", cfg)
    days = dated.groupBy("sale_date").agg(
        F.count_if(waits).alias("lines"),
        *[sum0(F.when(waits, F.col(c))).alias(c) for c in ("sales_amount", "sales_returns")],
    )
    period = days.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).where("first is not null")
    calendar = period.select(F.explode(F.sequence("first", "last")).alias("sale_date"))
    published = fx_rates_clean(fx_rates).where("fx_rate > 0").select(F.col("rate_date").alias("sale_date"))
    gaps = calendar.join(published, "sale_date", "left_anti").join(days, "sale_date", "left")
    none = F.lit(0)
    return gaps.select(
        F.col("sale_date").alias("day"), F.coalesce("lines", none.cast("bigint")).alias("lines"),
        F.coalesce("sales_amount", none.cast("double")).alias("sales_amount"), F.coalesce("sales_returns", none.cast("double")).alias("sales_returns"),
    )


def sales_days_without_rate(ledger: DataFrame, fx_rates: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Sale days whose local-currency lines got no usable rate (missing or zero)."""
    rows = ledger.where(
        (F.col("currency") == cfg.local_currency) & (F.col("fx_rate").isNull() | (F.col("fx_rate") == 0))
    )
    g = rows.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        sum0("sales_amount").alias("sales_amount"),
    )
    # At most one row per calendar day: a fixed-size table.
    dates = F.broadcast(
        fx_rates.select(parse_report_date("rate_date").alias("_rate_date")).distinct().withColumn("_has", F.lit(True))
    )
    joined = g.join(dates, g["sale_date"].eqNullSafe(dates["_rate_date"]), "left")
    return joined.select("sale_date", "lines", "sales_amount", F.col("_has").isNull().alias("no_rate_row"))


def register_conflicts(usd_invoices: DataFrame) -> DataFrame:
    """Register numbers entered more than once with different amounts."""
    parsed = usd_invoices.where(F.col("inv_num").isNotNull()).select(
        "inv_num", parse_amount("usd").alias("amount"), "register_file", "line_no"
    )
    g = parsed.groupBy("inv_num").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("amount")).alias("amounts"),
        F.min_by("amount", F.struct("register_file", "line_no")).alias("first_amount"),
    )
    return g.where(F.size("amounts") >= 2).select("inv_num", "entries", "amounts", "first_amount")


REGISTER_CONFLICTS_SQL = """
WITH p AS (
  SELECT inv_num, register_file, line_no,
    CASE WHEN regexp_matches(trim(replace(usd, ',', '')), '^-?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim(replace(usd, ',', '')) AS DOUBLE) END AS amount
  FROM usd_invoices WHERE inv_num IS NOT NULL),
f AS (SELECT inv_num, amount AS first_amount FROM p QUALIFY row_number() OVER (PARTITION BY inv_num ORDER BY register_file, line_no) = 1)
SELECT g.inv_num, entries, amounts, first_amount FROM (
  SELECT inv_num, count(*) AS entries, list_sort(list_distinct(list(amount) FILTER (WHERE amount IS NOT NULL))) AS amounts
  FROM p GROUP BY inv_num HAVING count(DISTINCT amount) >= 2) g JOIN f USING (inv_num)
"""


def cost_conflicts(product_costs: DataFrame) -> DataFrame:
    """Products listed more than once whose cost rows disagree (null differs from any number)."""
    g = product_costs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct("real_cost") + F.max(F.col("real_cost").isNull().cast("int"))).alias("_kinds"),
        F.array_sort(F.collect_list(F.struct("line_no", "real_cost"))).alias("_rows"),
        F.max_by(F.col("real_cost").isNull(), "line_no").alias("last_blank"),
    )
    return g.where(F.col("_kinds") > 1).select(
        "product_id", "versions", F.transform("_rows", lambda r: r["real_cost"]).alias("costs"), "last_blank"
    )


COST_CONFLICTS_SQL = """
SELECT product_id, count(*) AS versions, list(real_cost ORDER BY line_no) AS costs,
       arg_max(real_cost IS NULL, line_no) AS last_blank
FROM product_costs GROUP BY product_id
HAVING count(DISTINCT real_cost) + max(CASE WHEN real_cost IS NULL THEN 1 ELSE 0 END) > 1
"""


def register_unmatched(register_clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cleaned register invoices whose number matches no ledger line."""
    numbers = ledger.select(F.col("txn_number").alias("_txn")).where(F.col("_txn").isNotNull())
    unmatched = register_clean.where(F.col("inv_num").isNotNull()).join(
        numbers, F.col("inv_num") == F.col("_txn"), "left_anti"
    )
    return unmatched.select("inv_num", "inv_date", "location", "usd_amount")


def transaction_number_map(sales_report: DataFrame, flat_sales: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Every raw document id of both exports with the number and kind derived from it."""
    raw = (
        sales_report.where(is_detail_row())
        .select(F.col("txn_number").alias("raw_id"))
        .unionByName(flat_sales.select(F.col("txn_number").alias("raw_id")))
        .where(F.col("raw_id").isNotNull())
        .distinct()
    )
    number = parse_txn_number("raw_id", cfg)
    return raw.select("raw_id", number.alias("number")).withColumn(
        "kind",
        F.when(F.col("number").isNull(), F.lit(None).cast("string"))
        .when(is_credit_note("number", cfg), F.lit("credit_note"))
        .otherwise(F.lit("invoice")),
    )


TRANSACTION_NUMBER_MAP_SQL = """
WITH r AS (
  SELECT DISTINCT raw_id FROM (
    SELECT txn_number AS raw_id FROM sales_report WHERE regexp_matches(marker, '^[0-9]{4}$')
    UNION ALL SELECT txn_number FROM flat_sales) WHERE raw_id IS NOT NULL),
n AS (SELECT raw_id, CASE WHEN starts_with(raw_id, 'IN') THEN substr(raw_id, 8) ELSE substr(raw_id, 10) END AS rest FROM r),
m AS (SELECT raw_id, CASE WHEN regexp_matches(rest, '^[0-9]+$') THEN try_cast(rest AS BIGINT) END AS number FROM n)
SELECT raw_id, number,
  CASE WHEN number IS NULL THEN NULL WHEN length(CAST(number AS VARCHAR)) < 5 THEN 'credit_note' ELSE 'invoice' END AS kind
FROM m
"""


def transaction_number_collisions(number_map: DataFrame) -> DataFrame:
    """Derived numbers carried by several distinct raw ids, which merge documents."""
    g = number_map.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.count(F.lit(1)).alias("documents"),
        F.array_sort(F.collect_list("raw_id")).alias("raw_ids"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )
    return g.where(F.col("documents") >= 2)


TRANSACTION_NUMBER_COLLISIONS_SQL = """
SELECT number, count(*) AS documents, list_sort(list(raw_id)) AS raw_ids, list_sort(list_distinct(list(kind))) AS kinds
FROM transaction_number_map WHERE number IS NOT NULL GROUP BY number HAVING count(*) >= 2
"""


def flat_sales_validation(flat_sales: DataFrame, cfg: LedgerConfig = BASIC) -> DataFrame:
    """Non-blank flat-export cells that lenient parsing turns into null, every row included."""
    checks = {
        "sale_date": parse_lenient_date("sale_date"),
        "sales_amount": parse_amount("sales_amount"),
        "sales_returns": parse_amount("sales_returns"),
        "txn_number": parse_txn_number("txn_number", cfg),
    }
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    blank_to_null(name).isNotNull() & parsed.isNull(),
                    F.struct(F.lit(name).alias("field"), F.col(name).alias("value")),
                )
                for name, parsed in checks.items()
            ]
        )
    )
    return flat_sales.select(
        "export_file", "exported_at", "txn_number", "product_id", F.explode(failures).alias("f")
    ).select("export_file", "exported_at", "txn_number", "product_id", "f.field", "f.value")


def product_cost_history(product_costs: DataFrame) -> DataFrame:
    """Every cost row with its version number per product, the current one marked.

    Versions are numbered with ``number_within``, which spreads a product with
    very many rows over several tasks instead of one window partition.
    """
    numbered = number_within(product_costs, "product_id", "line_no", "version", "next_line_no")
    return numbered.select(
        "product_id", "line_no", "version", "real_cost", F.col("next_line_no").isNull().alias("is_current"),
        "next_line_no",
    )


PRODUCT_COST_HISTORY_SQL = """
SELECT product_id, line_no, CAST(row_number() OVER w AS INTEGER) AS version, real_cost,
       lead(line_no) OVER w IS NULL AS is_current, lead(line_no) OVER w AS next_line_no
FROM product_costs WINDOW w AS (PARTITION BY product_id ORDER BY line_no)
"""

CURRENT_PRODUCT_COSTS_SQL = """
SELECT product_id, real_cost, CAST(count(*) OVER (PARTITION BY product_id) AS BIGINT) AS versions
FROM product_costs QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1
"""

FX_RATES_CLEAN_SQL = """
SELECT DISTINCT CASE WHEN regexp_matches(rate_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                     THEN try_strptime(rate_date, '%d/%m/%Y')::DATE END AS rate_date, fx_rate
FROM fx_rates
"""

USD_REGISTER_CLEAN_SQL = """
SELECT inv_num, inv_date, CASE WHEN location = 'BYO' THEN 'SCBYO' ELSE location END AS location, acc_num,
  CASE WHEN regexp_matches(trim(replace(usd, ',', '')), '^-?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim(replace(usd, ',', '')) AS DOUBLE) END AS usd_amount,
  'USD' AS currency
FROM usd_invoices QUALIFY row_number() OVER (PARTITION BY inv_num ORDER BY register_file, line_no) = 1
"""

FLAT_SALES_DUPLICATE_ROWS_SQL = """
SELECT sale_date, txn_number, doc_type, customer_number, customer_name, product_id, product_name,
       location, salesperson, quantity, sales_amount, sales_returns
FROM (SELECT *, row_number() OVER (PARTITION BY sale_date, txn_number, doc_type, customer_number, customer_name,
        product_id, product_name, location, salesperson, quantity, sales_amount, sales_returns) AS copy FROM flat_sales)
WHERE copy > 1
"""

LEDGER_DUPLICATE_ROWS_SQL = f"""
SELECT * EXCLUDE (copy) FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(LEDGER_FULL_COLUMNS)}) AS copy FROM ledger_full)
WHERE copy > 1
"""

FLAT_SALES_VALIDATION_SQL = f"""
SELECT export_file, exported_at, txn_number, product_id, 'sale_date' AS field, sale_date AS value FROM flat_sales
  WHERE trim(sale_date) <> '' AND {sql_lenient_date('sale_date')} IS NULL
UNION ALL SELECT export_file, exported_at, txn_number, product_id, 'sales_amount', sales_amount FROM flat_sales
  WHERE trim(sales_amount) <> '' AND {sql_amount('sales_amount')} IS NULL
UNION ALL SELECT export_file, exported_at, txn_number, product_id, 'sales_returns', sales_returns FROM flat_sales
  WHERE trim(sales_returns) <> '' AND {sql_amount('sales_returns')} IS NULL
UNION ALL SELECT export_file, exported_at, txn_number, product_id, 'txn_number', txn_number FROM flat_sales
  WHERE trim(txn_number) <> '' AND {sql_txn('txn_number')} IS NULL
"""

REGISTER_UNMATCHED_SQL = """
SELECT inv_num, inv_date, location, usd_amount FROM usd_register_clean
WHERE inv_num IS NOT NULL AND inv_num NOT IN (SELECT txn_number FROM ledger_full WHERE txn_number IS NOT NULL)
"""

SALES_DAYS_WITHOUT_RATE_SQL = f"""
WITH g AS (SELECT sale_date, count(*) AS lines,
             coalesce(CAST(sum(CAST(floor(sales_amount * 1000000 + 0.5) AS DECIMAL(38, 0))) AS DOUBLE) / 1000000, 0.0) AS sales_amount
           FROM ledger_full
           WHERE currency = 'RTGS' AND (fx_rate IS NULL OR fx_rate = 0) GROUP BY sale_date),
d AS (SELECT DISTINCT {sql_report_date('rate_date')} AS rate_date FROM fx_rates)
SELECT sale_date, lines, sales_amount, NOT EXISTS (SELECT 1 FROM d WHERE d.rate_date IS NOT DISTINCT FROM g.sale_date) AS no_rate_row
FROM g
"""
