"""Column expressions: parsers, recodes, flags and exact money sums."""

from profitflow.functions.columns import (
    amount_is_valid,
    blank_to_null,
    category_rank,
    day_label,
    default_currency,
    exact_sum,
    is_credit_note,
    is_labour,
    month_start,
    parse_amount,
    parse_lenient_date,
    parse_report_date,
    parse_txn_number,
    recode,
    report_date_is_valid,
    sum0,
    to_number,
    txn_number_is_valid,
)

__all__ = [
    "amount_is_valid",
    "blank_to_null",
    "category_rank",
    "day_label",
    "default_currency",
    "exact_sum",
    "is_credit_note",
    "is_labour",
    "month_start",
    "parse_amount",
    "parse_lenient_date",
    "parse_report_date",
    "parse_txn_number",
    "recode",
    "report_date_is_valid",
    "sum0",
    "to_number",
    "txn_number_is_valid",
]
