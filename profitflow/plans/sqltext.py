"""Plain-SQL statements of what some jobs compute, for cross-checking.

Each statement reads the raw tables by name.  Statements over a ledger name
it as a relation (``ledger_full``, ``ledger_basic``) and are completed with
``with_relations``, which puts the ledger's own statement in front as a CTE.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` next to this module."""
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def with_relations(body: str, relations: dict[str, str]) -> str:
    """``body`` with each named relation defined by its statement as a CTE."""
    ctes = ",\n".join(f"{name} AS (\n{_strip_comments(sql).strip()}\n)" for name, sql in relations.items())
    body = _strip_comments(body).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


# Pieces of SQL text shared by several statements.
NUMBER_RE = r"'^-?[0-9]+(\.[0-9]+)?$'"
REPORT_DATE_RE = "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"
LENIENT_DATE_RE = "'^([0-9]{1,2})[/ -]([0-9]{1,2}|[A-Za-z]{3})[/ -]([0-9]{4}|[0-9]{2})$'"


def sql_amount(col: str) -> str:
    """SQL text of ``parse_amount``."""
    t = f"trim(replace({col}, ',', ''))"
    return f"(CASE WHEN regexp_matches({t}, {NUMBER_RE}) THEN CAST({t} AS DOUBLE) END)"


def sql_amount_ok(col: str) -> str:
    t = f"trim(replace({col}, ',', ''))"
    return f"coalesce(regexp_matches({t}, {NUMBER_RE}) OR {t} = '', true)"


def sql_report_date(col: str) -> str:
    """SQL text of ``parse_report_date``."""
    return f"(CASE WHEN regexp_matches({col}, {REPORT_DATE_RE}) THEN try_strptime({col}, '%d/%m/%Y')::DATE END)"


def sql_txn(col: str) -> str:
    """SQL text of ``parse_txn_number``."""
    rest = f"(CASE WHEN starts_with({col}, 'IN') THEN substr({col}, 8) ELSE substr({col}, 10) END)"
    return f"(CASE WHEN regexp_matches({rest}, '^[0-9]+$') THEN try_cast({rest} AS BIGINT) END)"


def sql_lenient_date(col: str) -> str:
    """SQL text of ``parse_lenient_date``."""
    s = f"trim({col})"
    def part(i: int) -> str:
        return f"regexp_extract({s}, {LENIENT_DATE_RE}, {i})"

    year = f"(CASE WHEN length({part(3)}) = 2 THEN '20' || {part(3)} ELSE {part(3)} END)"
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    month = (
        f"(CASE WHEN regexp_matches({part(2)}, '^[0-9]+$') THEN {part(2)} "
        f"ELSE CAST(list_position({months}, lower({part(2)})) AS VARCHAR) END)"
    )
    iso = f"{year} || '-' || {month} || '-' || {part(1)}"
    return f"(CASE WHEN regexp_matches({s}, {LENIENT_DATE_RE}) THEN try_strptime({iso}, '%Y-%m-%d')::DATE END)"


def sql_row_valid() -> str:
    """SQL text of ``row_is_valid`` over raw report columns."""
    d = "sale_date"
    return (
        f"{sql_amount_ok('sales_amount')} AND {sql_amount_ok('sales_returns')} AND {sql_amount_ok('quantity')} "
        f"AND (coalesce(trim({d}) = '', true) OR {sql_report_date(d)} IS NOT NULL) "
        f"AND {sql_txn('txn_number')} IS NOT NULL"
    )
