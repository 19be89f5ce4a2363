"""Ledger rules that are parameters rather than code.

``FULL`` reproduces the rules of the banded-report ledger (strict parsing,
first-wins register, last-wins costs, credit-note handling, VAT).  ``BASIC``
reproduces the flat-export ledger (lenient parsing, lookups that fan out on
repeated keys).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class LedgerConfig:
    # Band labels of the banded report, and the product-header test: the
    # character at ``product_separator_position`` (1-based) is the separator.
    customer_label: str = "Customer Number:"
    total_label: str = "Customer Total:"
    product_separator: str = "/"
    product_separator_position: int = 4
    # Fiscal years whose detail rows are kept, compared as text.
    kept_years: tuple[str, ...] = ("2020",)
    # Whole-value location recodes: old alias -> current code.
    sales_location_aliases: tuple[tuple[str, str], ...] = (("118ENT", "RET118"),)
    register_location_aliases: tuple[tuple[str, str], ...] = (("BYO", "SCBYO"),)
    # Document ids: characters skipped before the number.
    invoice_prefix: str = "IN"
    invoice_skip: int = 7
    other_skip: int = 9
    # Currency codes: register currency and the local currency.
    usd: str = "USD"
    local_currency: str = "RTGS"
    currency_levels: tuple[str, ...] = ("USD", "RTGS")
    # VAT factor: register amounts include VAT at this rate.
    vat_factor: float = 1.145
    # Product ids starting with this prefix are labour (cost 0).
    labour_prefix: str = "LAB"
    # A document number printing in fewer characters is a credit note.
    credit_note_digits: int = 5
    # Profile switches.
    strict: bool = True
    credit_notes: bool = True
    quantity_filter: bool = True
    # Line numbers per chunk of the distributed forward fill: small enough to
    # spread one file over many tasks, large enough that the per-chunk table
    # (rows / fill_chunk_rows) stays small.
    fill_chunk_rows: int = 16_384
    # Names of the profile, for messages and tables.
    name: str = field(default="full")


FULL = LedgerConfig()
BASIC = LedgerConfig(strict=False, credit_notes=False, quantity_filter=False, name="basic")
