"""Reusable DataFrame operators that Spark has no single built-in for."""

from profitflow.operators.dedupe import duplicate_rows, keep_first, keep_last
from profitflow.operators.fill import forward_fill

__all__ = ["duplicate_rows", "forward_fill", "keep_first", "keep_last"]
