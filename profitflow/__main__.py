"""Command line: ``python -m profitflow {full,basic} INPUT_DIR OUTPUT_DIR``.

INPUT_DIR holds the parquet tables of one run or, with ``--csv``, its CSV
exports; OUTPUT_DIR receives the ledger table, its CSV, the follow-up files and
the summaries.
"""

from __future__ import annotations

import argparse

from profitflow.runs import run_basic_ledger, run_full_ledger
from profitflow.session import build_session
from profitflow.sources import load_csv_inputs, load_inputs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="profitflow")
    parser.add_argument("profile", choices=["full", "basic"])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--csv", action="store_true", help="read <name>.csv exports instead of <name>.parquet tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"profitflow-{args.profile}")
    run = run_full_ledger if args.profile == "full" else run_basic_ledger
    print(run(spark, args.input_dir, args.output_dir, load_csv_inputs if args.csv else load_inputs))
    spark.stop()


if __name__ == "__main__":
    main()
