"""What auditors ask of the invoices: unbroken numbering and a sample in proportion to value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import is_credit_note, parse_report_date, parse_txn_number
from profitflow.operators.ranking import global_rank
from profitflow.plans.report import is_detail_row


def invoice_number_gaps(sales_report: DataFrame, usd_invoices: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Unbroken runs of invoice numbers that no report line carries, between the first and the last used one.

    ``in_register`` counts the numbers of a run that the USD register proves
    were issued.  ``sold_before`` is the latest readable sale date of the number
    just before the run.  Runs are never written out number by number.
    """
    used = sales_report.where(is_detail_row()).select(
        parse_txn_number("txn_number", cfg).alias("number"), parse_report_date("sale_date").alias("sold"), F.lit(1).alias("used")
    )
    registered = usd_invoices.select(F.col("inv_num").alias("number"), F.lit(None).cast("date").alias("sold"), F.lit(0).alias("used"))
    numbers = used.where(~is_credit_note("number", cfg)).unionByName(registered.where("number is not null"))
    numbers = numbers.groupBy("number").agg(F.max("sold").alias("sold"), F.max("used").alias("used"))

    # A number's place is how many used numbers there are up to it, so a used number
    # shares its place with the register's numbers that follow it.
    placed = global_rank(numbers, [F.col("number")], value="used", before_col="ahead")
    placed = placed.withColumn("place", F.round("ahead").cast("bigint") + F.col("used"))
    is_used = F.col("used") == 1
    here = placed.select("place", F.when(is_used, F.col("number")).alias("start"), "sold", F.when(~is_used, 1).alias("registered"))
    following = placed.where(is_used).select((F.col("place") - 1).alias("place"), F.col("number").alias("end"))
    runs = here.unionByName(following, allowMissingColumns=True).groupBy("place").agg(
        F.max("start").alias("start"), F.max("end").alias("end"), F.max("sold").alias("sold_before"), F.count("registered").alias("in_register")
    )
    return runs.where("end - start > 1").select(
        (F.col("start") + 1).alias("first_missing"), (F.col("end") - 1).alias("last_missing"),
        (F.col("end") - F.col("start") - 1).alias("missing"), "in_register", "sold_before",
    )


def audit_invoice_sample(totals: DataFrame, points: int = 100, cfg: LedgerConfig = FULL) -> DataFrame:
    """The invoices hit by ``points`` evenly spaced points on the line of all invoice amounts.

    Invoices are laid end to end by number, each as long as its total in whole
    cents.  An invoice worth at least one part in ``points`` of everything is always
    drawn, and the same invoices always give the same sample.  Credit notes and
    invoices without a positive total take no part.
    """
    cents = (F.round(F.col("invoice_total").cast("decimal(38,6)"), 2) * 100).cast("bigint")
    invoices = totals.where(~is_credit_note("txn_number", cfg)).select("txn_number", "invoice_total", cents.alias("cents"))
    line = global_rank(invoices.where("cents > 0"), [F.col("txn_number")], value="cents", before_col="start", total_col="all")
    whole = "decimal(20,0)"
    line = line.select("txn_number", "invoice_total", "cents", F.round("start").cast(whole).alias("start"), F.round("all").cast(whole).alias("all"))

    def points_up_to(cents_from_start: str) -> Column:
        return F.expr(f"({2 * points} * ({cents_from_start}) + all) div (2 * all)")

    hits = (points_up_to("start + cents") - points_up_to("start")).alias("hits")
    return line.select("txn_number", "invoice_total", hits).where("hits > 0")


INVOICE_NUMBER_GAPS_SQL = """
WITH used AS (
  SELECT m.number, max(CASE WHEN regexp_matches(r.sale_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                       THEN try_strptime(r.sale_date, '%d/%m/%Y')::DATE END) AS sold
  FROM sales_report r JOIN transaction_number_map m ON r.txn_number = m.raw_id
  WHERE regexp_matches(r.marker, '^[0-9]{4}$') AND m.kind = 'invoice' GROUP BY 1),
pairs AS (SELECT number, sold, lead(number) OVER (ORDER BY number) AS following FROM used)
SELECT number + 1 AS first_missing, following - 1 AS last_missing, following - number - 1 AS missing,
  (SELECT count(DISTINCT inv_num) FROM usd_invoices WHERE inv_num > number AND inv_num < following) AS in_register, sold AS sold_before
FROM pairs WHERE following - number > 1
"""

AUDIT_INVOICE_SAMPLE_SQL = """
WITH amounts AS (
  SELECT txn_number, invoice_total, CAST(round(CAST(invoice_total AS DECIMAL(30, 6)), 2) * 100 AS HUGEINT) AS cents
  FROM invoice_totals WHERE txn_number >= 10000),
line AS (
  SELECT *, sum(cents) OVER (ORDER BY txn_number) AS stop, sum(cents) OVER () AS total FROM amounts WHERE cents > 0)
SELECT txn_number, invoice_total, count(*) AS hits
FROM line JOIN range(1, 101) AS points(k) ON (2 * k - 1) * total > 200 * (stop - cents) AND (2 * k - 1) * total <= 200 * stop
GROUP BY ALL
"""
