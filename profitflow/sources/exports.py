"""CSV exports of the accounting package, read as all-string tables.

Each reader selects columns by header name (the real column order is not
fixed), renames them to the snake_case schema the ledgers use, and adds the
file name and a 1-based ``line_no`` so that jobs that depend on file order
(forward fill, first-wins, last-wins) can order rows without a global sort.

Spark's permissive CSV parser pads short rows with nulls and cuts long ones;
header rows of the banded report are short, so that is what we want.

Cells may hold commas, doubled quotes and line breaks.  A line break inside a
cell cannot be told from the end of a record without reading from the start, so
each file is read by one task; exports of many files are read in parallel.
An empty cell, quoted or not, and ``NA`` are missing values.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitflow.sources.tables import TABLE_NAMES, LedgerInputs

# Header names of the exports, normalised (lower case, runs of other
# characters as one underscore), and the column each becomes.
REPORT_HEADERS = {
    "year": "marker",
    "prd": "period",
    "type": "doc_type",
    "date": "sale_date",
    "transaction_number": "txn_number",
    "location": "location",
    "salesprsn": "salesperson",
    "quantity": "quantity",
    "sales_amount": "sales_amount",
    "sales_returns": "sales_returns",
    "cost_of_sales": "cost_of_sales",
    "percent": "percent",
}
FLAT_HEADERS = {
    "date": "sale_date",
    "transaction_number": "txn_number",
    "type": "doc_type",
    "customer_number": "customer_number",
    "customer_name": "customer_name",
    "product_id": "product_id",
    "product_name": "product_name",
    "location": "location",
    "salesprsn": "salesperson",
    "quantity": "quantity",
    "sales_amount": "sales_amount",
    "sales_returns": "sales_returns",
}
RATE_HEADERS = {"date": "rate_date", "scrate": "fx_rate", "fx_rate": "fx_rate", "rate_date": "rate_date"}
REGISTER_HEADERS = {
    "inv_num": "inv_num",
    "date": "inv_date",
    "location": "location",
    "acc_num": "acc_num",
    "usd": "usd",
}
COST_HEADERS = {"product_id": "product_id", "real_cost": "real_cost"}


def normalise_header(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def _read_strings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def _rename(df: DataFrame, mapping: dict[str, str]) -> list:
    cols = []
    seen = set()
    for name in df.columns:
        target = mapping.get(normalise_header(name))
        target = target or (name if name in mapping.values() else None)
        if target and target not in seen:
            cell = F.col(f"`{name}`")
            cols.append(F.when(~cell.isin("", "NA"), cell).alias(target))
            seen.add(target)
    missing = [t for t in dict.fromkeys(mapping.values()) if t not in seen]
    cols.extend(F.lit(None).cast("string").alias(t) for t in missing)
    return cols


def with_file_order(df: DataFrame, file_col: str, line_col: str = "line_no") -> DataFrame:
    """Add ``file_col`` (file name) and ``line_col`` (1-based data record in that file).

    Must be applied directly to a file scan.  Rows of one file split are read
    in order by one task, so their position is the split's offset in the file
    plus the row's index within the split.  Only a per-split row count (one
    row per split) is windowed over the file; rows are never gathered by file.
    """
    scanned = df.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias(file_col),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    splits = scanned.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_rid").alias("_first_rid")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    # One short row per split: broadcast, so that the lines themselves are not shuffled.
    ordered = scanned.join(F.broadcast(splits.select("_path", "_block", "_offset", "_first_rid")), ["_path", "_block"])
    return ordered.withColumn(
        line_col, (F.col("_offset") + F.col("_rid") - F.col("_first_rid") + 1).cast("bigint")
    ).drop("_path", "_block", "_rid", "_offset", "_first_rid")


def read_sales_report_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Banded "sales by customer" report files, one row per report line."""
    raw = with_file_order(_read_strings(spark, path), "report_file")
    return raw.select("report_file", "line_no", *_rename(raw.drop("report_file", "line_no"), REPORT_HEADERS))


def read_flat_sales_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Flat sales export files; the file's modification time stands for its export time."""
    raw = _read_strings(spark, path)
    return raw.select(
        F.col("_metadata.file_name").alias("export_file"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        *_rename(raw, FLAT_HEADERS),
    )


def read_fx_rates_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Daily rate list: ``rate_date`` as text, ``fx_rate`` as a double (bad text null)."""
    raw = _read_strings(spark, path)
    cols = _rename(raw, {**RATE_HEADERS})
    out = raw.select(*cols)
    return out.select("rate_date", F.col("fx_rate").try_cast("double").alias("fx_rate"))


def read_usd_invoices_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """USD register files with their register order (file name, line)."""
    raw = with_file_order(_read_strings(spark, path), "register_file")
    out = raw.select("register_file", "line_no", *_rename(raw.drop("register_file", "line_no"), REGISTER_HEADERS))
    return out.select(
        F.trim(F.col("inv_num")).try_cast("bigint").alias("inv_num"),
        "inv_date",
        "location",
        "acc_num",
        "usd",
        "register_file",
        "line_no",
    )


def read_product_costs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cost master rows of one file in file order; a later row of a product supersedes earlier ones."""
    raw = with_file_order(_read_strings(spark, path), "_cost_file")
    out = raw.select("line_no", *_rename(raw.drop("_cost_file", "line_no"), COST_HEADERS))
    return out.select(
        "product_id",
        F.trim(F.col("real_cost")).try_cast("double").alias("real_cost"),
        "line_no",
    )


def load_csv_inputs(spark: SparkSession, base: str, names: tuple[str, ...] = TABLE_NAMES) -> LedgerInputs:
    """Open the named exports of ``base``: each is ``<name>.csv``, a file or a folder of files."""
    readers = {
        "sales_report": read_sales_report_csv,
        "flat_sales": read_flat_sales_csv,
        "usd_invoices": read_usd_invoices_csv,
        "fx_rates": read_fx_rates_csv,
        "product_costs": read_product_costs_csv,
    }
    return LedgerInputs(**{n: readers[n](spark, f"{base.rstrip('/')}/{n}.csv") for n in names})
