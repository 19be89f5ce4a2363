"""End-to-end jobs: report flattening, both ledgers and what is derived from them."""
