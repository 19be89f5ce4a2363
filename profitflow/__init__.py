"""profitflow: a Spark-native sales-ledger engine.

It turns raw accounting exports (a banded "sales by customer" report, a flat
line export, a USD invoice register, daily exchange rates and a product cost
master) into a profit-annotated ledger, and derives summaries, audits and
monitoring jobs from it.  Every step is a lazy DataFrame transformation, so
Catalyst and AQE plan the whole job at once.
"""

from profitflow.config import BASIC, FULL, LedgerConfig

__all__ = ["BASIC", "FULL", "LedgerConfig"]
