"""The banded "sales by customer" report: flattening, validation and profiles.

Row kinds are told apart by ``marker`` (the report's ``Year`` column): a
customer header (``Customer Number:``), a product header (fourth character
``/``), a detail row (the sale's year as text), a customer total, or layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import (
    amount_is_valid,
    blank_to_null,
    parse_amount,
    parse_report_date,
    parse_txn_number,
    recode,
    report_date_is_valid,
    txn_number_is_valid,
)
from profitflow.operators import forward_fill

REPORT_LINE_COLUMNS = [
    "period",
    "doc_type",
    "sale_date",
    "txn_number",
    "location",
    "salesperson",
    "quantity",
    "sales_amount",
    "sales_returns",
]
HEADER_COLUMNS = ["account_number", "account_name", "product_id", "product_name"]
FLAT_REPORT_COLUMNS = ["report_file", "line_no", *REPORT_LINE_COLUMNS, *HEADER_COLUMNS]
VALIDATED_FIELDS = ["sales_amount", "sales_returns", "quantity", "sale_date", "txn_number"]


def is_customer_header(cfg: LedgerConfig = FULL) -> Column:
    return F.coalesce(F.col("marker") == cfg.customer_label, F.lit(False))


def is_customer_total(cfg: LedgerConfig = FULL) -> Column:
    return F.coalesce(F.col("marker") == cfg.total_label, F.lit(False))


def is_product_header(cfg: LedgerConfig = FULL) -> Column:
    pos = cfg.product_separator_position
    return F.coalesce(F.substring("marker", pos, 1) == cfg.product_separator, F.lit(False))


def is_detail_row() -> Column:
    """Any detail row, whatever its year: the marker is four digits."""
    return F.coalesce(F.col("marker").rlike(r"^[0-9]{4}$"), F.lit(False))


def is_kept_row(cfg: LedgerConfig = FULL) -> Column:
    """A detail row of a kept fiscal year, compared as text."""
    return F.coalesce(F.col("marker").isin(*cfg.kept_years), F.lit(False))


def flatten_report(report: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """One row per kept detail line, with customer and product carried down.

    Headers set ``account_number``/``account_name`` (customer) or
    ``product_id``/``product_name`` (product); each carries down the file on
    its own until its next non-null value, so a product carries across
    customers and a blank name keeps the earlier one.  Rows that neither set
    a value nor are kept cannot change the result, so they are dropped before
    the fill's shuffle.
    """
    cust, prod = is_customer_header(cfg), is_product_header(cfg)
    relevant = report.where(cust | prod | is_kept_row(cfg)).select(
        "report_file",
        "line_no",
        "marker",
        *REPORT_LINE_COLUMNS,
        F.when(cust, F.col("period")).alias("account_number"),
        F.when(cust, F.col("sale_date")).alias("account_name"),
        F.when(prod, F.col("marker")).alias("product_id"),
        F.when(prod, F.col("period")).alias("product_name"),
    )
    filled = forward_fill(relevant, HEADER_COLUMNS, "report_file", "line_no", cfg.fill_chunk_rows)
    return filled.where(is_kept_row(cfg)).select(*FLAT_REPORT_COLUMNS)


def field_checks(cfg: LedgerConfig = FULL) -> dict[str, Column]:
    """Strict parse check per field of a kept detail row; true means accepted."""
    return {
        "sales_amount": amount_is_valid("sales_amount"),
        "sales_returns": amount_is_valid("sales_returns"),
        "quantity": amount_is_valid("quantity"),
        "sale_date": report_date_is_valid("sale_date"),
        "txn_number": txn_number_is_valid("txn_number", cfg),
    }


def row_is_valid(cfg: LedgerConfig = FULL) -> Column:
    """True when every strict check of the row passes."""
    checks = list(field_checks(cfg).values())
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def validate_flat_report(flat: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """One row per (kept row, failing field), with the raw cell (null when blank)."""
    return failing_cells(flat, field_checks(cfg), ["report_file", "line_no"])


def failing_cells(rows: DataFrame, checks: dict[str, Column], keys: list[str]) -> DataFrame:
    """One row per (row, field whose check is false), with ``keys`` and the raw cell (null when blank)."""
    failures = F.array_compact(
        F.array(
            *[
                F.when(~ok, F.struct(F.lit(name).alias("field"), blank_to_null(name).alias("value")))
                for name, ok in checks.items()
            ]
        )
    )
    return rows.select(*keys, F.explode(failures).alias("f")).select(*keys, "f.field", "f.value")


def sales_report_validation(report: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """The quarantine of the full ledger: kept detail rows that strict parsing rejects.

    Validation reads only detail rows and needs no carried header, so it runs
    on the scan without the fill's shuffle.
    """
    kept = report.where(is_kept_row(cfg)).select("report_file", "line_no", *REPORT_LINE_COLUMNS)
    return validate_flat_report(kept, cfg)


def accepted_report_lines(report: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Accepted kept lines, typed, with customer and product carried down.

    Equal to ``parsed_report_lines(flatten_report(report))``, but rows are
    checked, parsed and cut to typed columns before the fill's shuffle:
    parsing runs once on the scan side, rejected rows are not shuffled, and
    typed values are smaller than their text.
    """
    cust, prod, kept = is_customer_header(cfg), is_product_header(cfg), is_kept_row(cfg)
    headers = [
        F.when(cust, F.col("period")).alias("account_number"),
        F.when(cust, F.col("sale_date")).alias("account_name"),
        F.when(prod, F.col("marker")).alias("product_id"),
        F.when(prod, F.col("period")).alias("product_name"),
    ]
    relevant = report.where(cust | prod | kept)
    rows = relevant.where(~kept | row_is_valid(cfg)).select(
        "report_file",
        "line_no",
        kept.alias("_kept"),
        F.when(kept, parse_report_date("sale_date")).alias("sale_date"),
        F.when(kept, parse_txn_number("txn_number", cfg)).alias("txn_number"),
        F.when(kept, recode("location", cfg.sales_location_aliases)).alias("location"),
        F.when(kept, F.col("salesperson")).alias("salesperson"),
        F.when(kept, parse_amount("quantity")).alias("quantity"),
        F.when(kept, parse_amount("sales_amount")).alias("sales_amount"),
        F.when(kept, parse_amount("sales_returns")).alias("sales_returns"),
        F.when(kept, F.col("doc_type")).alias("doc_type"),
        *headers,
    )
    # Header values and file lengths come straight from the scan: the fill's
    # per-chunk summaries need only these few columns.
    source = report.where(cust | prod | kept).select("report_file", "line_no", *headers)
    filled = forward_fill(rows, HEADER_COLUMNS, "report_file", "line_no", cfg.fill_chunk_rows, source=source)
    return filled.where(F.col("_kept")).drop("_kept")


def parsed_report_lines(flat: DataFrame, cfg: LedgerConfig = FULL) -> DataFrame:
    """Accepted kept rows with typed fields, quarantined rows removed."""
    return flat.where(row_is_valid(cfg)).select(
        "report_file",
        "line_no",
        parse_report_date("sale_date").alias("sale_date"),
        parse_txn_number("txn_number", cfg).alias("txn_number"),
        recode("location", cfg.sales_location_aliases).alias("location"),
        "salesperson",
        parse_amount("quantity").alias("quantity"),
        parse_amount("sales_amount").alias("sales_amount"),
        parse_amount("sales_returns").alias("sales_returns"),
        "account_number",
        "account_name",
        "product_name",
        "product_id",
        "doc_type",
    )
