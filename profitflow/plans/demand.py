"""Units of each product that the coming month needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitflow.config import FULL, LedgerConfig
from profitflow.functions import is_credit_note, is_labour, sum0

#: Months of which the middle one, by units, can be a product's level; odd, so that there is one.
SPANS = (3, 5, 7, 9, 11)
#: Earlier months that the choice between them is tried on.
TRIALS = 3


def product_demand_forecast(ledger: DataFrame, month: dt.date, cfg: LedgerConfig = FULL) -> DataFrame:
    """(product_id, forecast_units) for every product sold before ``month``, the first day of the month to forecast.

    The forecast is the median of a product's monthly units over the last months,
    months without a sale included.  Most products sell in few months and now and
    then in bulk, and a median misses the fewest units where an average or a trend
    would follow the bulk sales.  How many months to look back is the choice that
    would have missed the fewest units, over all products together, in the
    ``TRIALS`` months before ``month``; each trial sees only what was sold before
    it.  Lines dated from ``month`` on are dropped first and cannot influence
    anything.

    Labour, credit notes and lines without a product or date take no part.  A
    forecast is never negative or null; an empty ledger gives no rows.
    """
    sold = ledger.where(
        F.col("product_id").isNotNull() & ~is_labour("product_id", cfg) & ~is_credit_note("txn_number", cfg) & (F.col("sale_date") < F.lit(month))
    )
    # Whole months back from the month to forecast: 1 is the one before it.
    ago = (F.lit(month.year * 12 + month.month) - F.year("sale_date") * 12 - F.month("sale_date")).alias("ago")
    months = sold.groupBy("product_id", ago).agg(sum0("quantity").alias("units"))
    each = [sum0(F.when(F.col("ago") == back, F.col("units"))) for back in range(1, max(SPANS) + TRIALS + 1)]
    products = months.groupBy("product_id").agg(F.array(*each).alias("units")).checkpoint()

    def forecast(trial: int, span: int) -> Column:
        """The median of the ``span`` months before the month that lies ``trial`` months back."""
        middle = F.sort_array(F.slice("units", trial + 1, span))[span // 2]
        return F.greatest(middle, F.lit(0.0))

    missed = products.agg(*[
        sum0(sum((F.abs(forecast(trial, span) - F.col("units")[trial - 1]) for trial in range(1, TRIALS + 1)), F.lit(0.0))) for span in SPANS
    ]).first()
    best = min(zip(missed, SPANS))[1]
    return products.select("product_id", forecast(0, best).alias("forecast_units"))
