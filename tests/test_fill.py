"""The chunked forward fill equals one window over each whole file."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from profitflow.operators import forward_fill


def _rows(seed=3, files=3, n=200):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        for line in range(1, n + 1):
            a = f"a{line}" if rnd.random() < 0.05 else None
            b = f"b{line}" if rnd.random() < 0.2 else None
            rows.append((f"file{f}", line, a, b))
    return rows


def test_chunked_fill_equals_single_window(spark):
    df = spark.createDataFrame(_rows(), "f string, line bigint, a string, b string")
    w = Window.partitionBy("f").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("f", "line", F.last("a", True).over(w).alias("a"), F.last("b", True).over(w).alias("b"))
    for chunk in (1, 7, 50, 1000):
        got = forward_fill(df, ["a", "b"], "f", "line", chunk_rows=chunk)
        assert sorted(got.collect()) == sorted(want.collect()), chunk


def test_fill_never_crosses_files_and_keeps_leading_nulls(spark):
    rows = [("x", 1, None), ("x", 2, "h"), ("x", 3, None), ("y", 1, None), ("y", 2, None)]
    df = spark.createDataFrame(rows, "f string, line bigint, a string")
    got = {(r.f, r.line): r.a for r in forward_fill(df, ["a"], "f", "line", chunk_rows=1).collect()}
    assert got == {("x", 1): None, ("x", 2): "h", ("x", 3): "h", ("y", 1): None, ("y", 2): None}


def test_fill_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(seed=9), "f string, line bigint, a string, b string")
    a = forward_fill(df.repartition(1), ["a", "b"], "f", "line", chunk_rows=13).collect()
    b = forward_fill(df.repartition(7), ["a", "b"], "f", "line", chunk_rows=13).collect()
    assert sorted(a) == sorted(b)


def test_number_within_spans_partitions(spark):
    from profitflow.operators.ranking import number_within

    # A made-up table where one key holds most rows, so it spans partitions.
    rows = [("hot", i) for i in range(1, 301)] + [("a", 5), ("a", 2), ("b", 7)]
    df = spark.createDataFrame(rows, "k string, n bigint")
    got = {(r.k, r.n): (r.position, r.next_value) for r in number_within(df, "k", "n", partitions=7).collect()}
    assert got[("hot", 1)] == (1, 2) and got[("hot", 150)] == (150, 151) and got[("hot", 300)] == (300, None)
    assert got[("a", 2)] == (1, 5) and got[("a", 5)] == (2, None) and got[("b", 7)] == (1, None)


def test_early_parse_equals_flatten_then_parse(spark, data_dir):
    import os

    from profitflow.plans.report import accepted_report_lines, flatten_report, parsed_report_lines
    from profitflow.sources import read_table

    report = read_table(spark, os.path.join(data_dir, "odd"), "sales_report")
    cols = ["report_file", "line_no", "sale_date", "txn_number", "location", "quantity", "sales_amount",
            "account_number", "account_name", "product_id", "product_name"]
    a = accepted_report_lines(report).select(*cols)
    b = parsed_report_lines(flatten_report(report)).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
