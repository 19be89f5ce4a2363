"""Column-to-column functions used by every ledger job.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig

# A plain decimal number: optional minus sign, digits, optional fraction.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Report dates: day/month/year with slashes, 1-2 digit day and month, 4-digit year.
REPORT_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Flat-export dates: day first; '/', '-' or space between the parts; month as a
# number or a three-letter English name; two- or four-digit year.
LENIENT_DATE_PATTERN = r"^([0-9]{1,2})[/ -]([0-9]{1,2}|[A-Za-z]{3})[/ -]([0-9]{4}|[0-9]{2})$"
# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
DIGITS_PATTERN = r"^[0-9]+$"
# Money sums are exact over values rounded to this many decimals, so totals do
# not depend on partitioning or on the order in which rows meet.
SUM_SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or white-space-only text; the text otherwise."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def _clean_number_text(c: Column) -> Column:
    return F.trim(F.translate(c, ",", ""))


def amount_is_valid(c: Column | str) -> Column:
    """True when a money or quantity cell is blank or a plain number once commas go."""
    c = _col(c)
    cleaned = _clean_number_text(c)
    return F.coalesce(cleaned.rlike(NUMBER_PATTERN) | (cleaned == ""), F.lit(True))


def parse_amount(c: Column | str) -> Column:
    """Thousands commas removed, then a double; blank or malformed text gives null."""
    c = _col(c)
    cleaned = _clean_number_text(c)
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.cast("double"))


def to_number(c: Column | str) -> Column:
    """A number read as is, without removing commas: ``1,145.00`` gives null."""
    c = F.trim(_col(c))
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


def parse_report_date(c: Column | str) -> Column:
    """Day/month/year with slashes (``3/11/2020`` or ``03/11/2020``); else null."""
    c = _col(c)
    return F.when(c.rlike(REPORT_DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def report_date_is_valid(c: Column | str) -> Column:
    """True when the cell is blank or a real calendar date in report form."""
    c = _col(c)
    return F.coalesce(F.trim(c) == "", F.lit(True)) | parse_report_date(c).isNotNull()


def parse_lenient_date(c: Column | str) -> Column:
    """Day-first dates in the mixed forms of the flat export; bad text gives null.

    Accepts ``03/02/2020``, ``3/2/2020``, ``03-02-2020``, ``03 Feb 2020`` and
    ``3/2/20``; a two-digit year means 20yy.  Impossible dates give null.
    """
    s = F.trim(_col(c))
    # One match checks the whole text, and the parts are cut out of it without patterns.
    # Outside of a condition, what they share is computed once a row.
    parts = F.translate(F.regexp_extract(s, LENIENT_DATE_PATTERN, 0), "/ ", "--")
    day = F.substring_index(parts, "-", 1)
    month_text = F.substring_index(F.substring_index(parts, "-", 2), "-", -1)
    year_text = F.substring_index(parts, "-", -1)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.when(F.length(month_text) < 3, month_text).otherwise(F.array_position(months, F.lower(month_text)).cast("string"))
    year = F.when(F.length(year_text) == 2, F.concat(F.lit("20"), year_text)).otherwise(year_text)
    return F.concat_ws("-", year, month, day).try_cast("date")


def _txn_rest(c: Column, cfg: LedgerConfig) -> Column:
    return F.when(
        c.startswith(cfg.invoice_prefix), F.substring(c, cfg.invoice_skip + 1, 1 << 30)
    ).otherwise(F.substring(c, cfg.other_skip + 1, 1 << 30))


def parse_txn_number(c: Column | str, cfg: LedgerConfig = FULL) -> Column:
    """The number inside a document id.

    Skips ``invoice_skip`` characters when the id starts with the invoice prefix,
    else ``other_skip``, and reads the rest when it is all digits; else null.
    """
    c = _col(c)
    rest = _txn_rest(c, cfg)
    return F.when(rest.rlike(DIGITS_PATTERN), rest.try_cast("bigint"))


def txn_number_is_valid(c: Column | str, cfg: LedgerConfig = FULL) -> Column:
    """True when the id is non-blank and yields a number."""
    return F.coalesce(parse_txn_number(c, cfg).isNotNull(), F.lit(False))


def is_credit_note(number: Column | str, cfg: LedgerConfig = FULL) -> Column:
    """A document number printing in fewer than ``credit_note_digits`` characters."""
    return F.length(_col(number).cast("string")) < cfg.credit_note_digits


def is_labour(product_id: Column | str, cfg: LedgerConfig = FULL) -> Column:
    """Product id starts with the labour prefix; false when missing."""
    return F.coalesce(_col(product_id).startswith(cfg.labour_prefix), F.lit(False))


def recode(c: Column | str, mapping: Iterable[tuple[str, str]]) -> Column:
    """Whole-value recode; values not in the mapping pass through."""
    c = _col(c)
    out = None
    for old, new in mapping:
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def default_currency(c: Column | str, cfg: LedgerConfig = FULL) -> Column:
    """The register currency stays; anything else, missing included, is local."""
    return F.when(_col(c) == cfg.usd, F.lit(cfg.usd)).otherwise(F.lit(cfg.local_currency))


def category_rank(c: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of the value in a fixed level order; null when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c)).cast("int")
    return F.when(pos > 0, pos)


def day_label(c: Column | str) -> Column:
    """Two-digit day of the month."""
    return F.date_format(_col(c), "dd")


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def money_units(c: Column | str, scale: int = SUM_SCALE) -> Column:
    """A money value as a whole count of 10^-scale units, rounded half up, for amounts of any size.

    The fraction is taken off in double arithmetic: ``floor`` would return a
    bigint and cut every value beyond its range.
    """
    shifted = _col(c).cast("double") * (10**scale) + 0.5
    return (shifted - F.pmod(shifted, F.lit(1.0))).cast("decimal(38,0)")


def exact_sum(c: Column | str, scale: int = SUM_SCALE) -> Column:
    """Sum of values rounded to ``scale`` decimals, added exactly as decimals.

    Double sums depend on the order rows are added in; this one does not, so a
    total is the same on any cluster layout.  Null when every value is null.
    """
    return F.sum(money_units(c, scale)).cast("double") / 10**scale


def sum0(c: Column | str, scale: int = SUM_SCALE) -> Column:
    """``exact_sum`` that is 0 rather than null when every value is null."""
    return F.coalesce(exact_sum(c, scale), F.lit(0.0))
