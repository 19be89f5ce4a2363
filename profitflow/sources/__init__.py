"""Readers and writers for the ledger's inputs and outputs."""

from profitflow.sources.exports import (
    load_csv_inputs,
    read_flat_sales_csv,
    read_fx_rates_csv,
    read_product_costs_csv,
    read_sales_report_csv,
    read_usd_invoices_csv,
)
from profitflow.sources.tables import LedgerInputs, load_inputs, read_table
from profitflow.sources.sinks import write_csv, write_table

__all__ = [
    "LedgerInputs",
    "load_csv_inputs",
    "load_inputs",
    "read_flat_sales_csv",
    "read_fx_rates_csv",
    "read_product_costs_csv",
    "read_sales_report_csv",
    "read_table",
    "read_usd_invoices_csv",
    "write_csv",
    "write_table",
]
