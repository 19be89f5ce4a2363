"""Forward fill down an ordered file, distributed by line-number chunks.

A window with only the file as partition key would send a whole file, which
may hold a large share of all rows, to one task.  Instead every file is cut
into chunks of ``chunk_rows`` consecutive line numbers:

1. each chunk is filled on its own with ``last(ignorenulls)`` over a window
   partitioned by (file, chunk);
2. the last non-null value of every chunk is taken from the rows that set a
   value, with a partial ``max_by`` aggregate (combined map-side, no window);
3. every chunk of every file (0 up to the file's last line) gets the last
   value of the chunks before it: a window over a table ``chunk_rows`` times
   smaller than the input;
4. the carried value is joined back and used where the local fill is null.

The result equals one window over the whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_fill_chunk"


def _chunk_of(order_col: str, chunk_rows: int):
    return F.floor(F.col(order_col) / F.lit(chunk_rows)).cast("bigint")


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    partition_col: str,
    order_col: str,
    chunk_rows: int = 16_384,
    source: DataFrame | None = None,
) -> DataFrame:
    """Replace nulls in ``columns`` by the last non-null value above, per ``partition_col``.

    ``order_col`` must be an integer position, unique within a partition.
    Each column is filled on its own; leading nulls stay null.  ``source``
    may give the same rows as ``df`` in a cheaper form (for instance before
    a repartition); the small per-chunk summaries are read from it.
    """
    src = df if source is None else source
    keyed = df.withColumn(CHUNK, _chunk_of(order_col, chunk_rows))
    upto_here = (
        Window.partitionBy(partition_col, CHUNK)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = keyed.select(
        *[c for c in keyed.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(upto_here).alias(c) for c in columns],
    )

    has_value = F.lit(False)
    for c in columns:
        has_value = has_value | F.col(c).isNotNull()
    setters = src.where(has_value).withColumn(CHUNK, _chunk_of(order_col, chunk_rows))
    # max_by skips rows whose ordering is null, so each column keeps its own
    # last non-null value of the chunk.
    chunk_last = setters.groupBy(partition_col, CHUNK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in columns]
    )
    # Every chunk of every file, so that chunks without a value get one too.
    all_chunks = (
        src.groupBy(partition_col)
        .agg(F.max(order_col).alias("_last"))
        .select(partition_col, F.explode(F.sequence(F.lit(0).cast("bigint"), _chunk_of("_last", chunk_rows))).alias(CHUNK))
    )
    summary = all_chunks.join(chunk_last, [partition_col, CHUNK], "left")
    earlier_chunks = Window.partitionBy(partition_col).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        partition_col,
        CHUNK,
        *[F.last(c, ignorenulls=True).over(earlier_chunks).alias(f"_carried_{c}") for c in columns],
    )
    joined = local.join(carried, [partition_col, CHUNK], "left")
    return joined.select(
        *[c for c in df.columns if c not in columns],
        *[F.coalesce(F.col(c), F.col(f"_carried_{c}")).alias(c) for c in columns],
    )
