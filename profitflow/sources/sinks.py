"""Writers for ledger tables and the CSV files handed to people."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new parquet table at ``path``; an existing path is an error.

    Nothing that is already there is removed: a newer table goes to a new
    path (see ``profitflow.runs``).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, null_value: str = "", single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header line into the new folder ``path``.

    ``null_value`` is what a missing cell prints as: empty for the full
    profile, ``NA`` for the basic one.  ``single_file`` gathers the finished rows
    in one part file; use it only for outputs known to be small, such as a
    summary.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("escape", '"')
        # Keep leading and trailing spaces: ' HQ' and 'HQ' are different branches.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
