"""Account identity clusters against a brute-force union-find on hand-made rows."""

import os

from profitflow.plans.customers import account_identity_clusters, name_key


def _union_find(pairs, accounts):
    parent = {a: a for a in accounts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for a, n in pairs:
        by_name.setdefault(n, []).append(a)
    for group in by_name.values():
        for other in group[1:]:
            ra, rb = find(group[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    roots = {a: find(a) for a in accounts}
    members = {}
    for a, r in roots.items():
        members.setdefault(r, []).append(a)
    return {a: (min(members[r]), len(members[r])) for a, r in roots.items()}


def test_clusters_on_made_up_accounts(spark):
    # Made-up accounts and names for the test: a chain A-B-C through two names,
    # a case/space variant, an account without a name and a loner.
    report = spark.createDataFrame(
        [
            ("Customer Number:", "C3", "Acme  Ltd", 1, "f"),
            ("Customer Number:", "C9", None, 2, "f"),
            ("2020", "11", "02/11/2020", 3, "f"),
        ],
        "marker string, period string, sale_date string, line_no bigint, report_file string",
    )
    flat = spark.createDataFrame(
        [("C1", "acme ltd"), ("C1", "Beta Co"), ("C2", "BETA CO "), ("C5", "Gamma"), (None, "Gamma")],
        "customer_number string, customer_name string",
    )
    got = {r.account_number: (r.cluster_id, r.cluster_size) for r in account_identity_clusters(report, flat).collect()}
    assert got == {
        "C1": ("C1", 3),
        "C2": ("C1", 3),
        "C3": ("C1", 3),
        "C9": ("C9", 1),
        "C5": ("C5", 1),
    }


def test_clusters_match_union_find_on_sample(spark, data_dir):
    from profitflow.sources import read_table

    base = os.path.join(data_dir, "odd")
    report, flat = read_table(spark, base, "sales_report"), read_table(spark, base, "flat_sales")
    got = {r.account_number: (r.cluster_id, r.cluster_size) for r in account_identity_clusters(report, flat).collect()}
    pairs = report.where("marker = 'Customer Number:'").selectExpr("period AS a", "sale_date AS n").unionByName(
        flat.selectExpr("customer_number AS a", "customer_name AS n")
    )
    rows = pairs.where("a IS NOT NULL").select("a", name_key("n").alias("k")).distinct().collect()
    accounts = {r.a for r in rows}
    want = _union_find([(r.a, r.k) for r in rows if r.k is not None], accounts)
    assert got == want
