"""Parquet tables of the raw exports, one table per input kind."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("sales_report", "flat_sales", "usd_invoices", "fx_rates", "product_costs")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files or directories."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LedgerInputs:
    """The raw inputs of both ledgers.  Any may be ``None`` when a job does not need it."""

    sales_report: DataFrame | None = None
    flat_sales: DataFrame | None = None
    usd_invoices: DataFrame | None = None
    fx_rates: DataFrame | None = None
    product_costs: DataFrame | None = None


def load_inputs(spark: SparkSession, base: str, names: tuple[str, ...] = TABLE_NAMES) -> LedgerInputs:
    """Lazily open the named tables of ``base``; nothing is read until an action."""
    return LedgerInputs(**{n: read_table(spark, base, n) for n in names})

