"""Allow and block rules for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares first.
SHORT = 8


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column | str) -> Column:
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of these names).

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``.  A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's path.  Every distinct host and path is expanded into host suffixes of
    as many labels and path prefixes of as many characters as rules have; these
    expressions are joined with the rules on a short prefix of their SHA-256
    and confirmed by the whole digest.  The longest fitting rule decides; among
    equally long ones that with the longer host, then a block rule.

    URLs no rule fits get ``default`` and a null ``rule``.  Null URLs and those
    without ``://`` have an empty host and path.  Repeated rows stay; an empty
    rule table is fine.
    """
    rest = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = urls.select(*rest, url_host(url).alias("host"), url_path(url).alias("path"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())  # at most one for each path length
    known = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("_host"),
        F.sha2(F.concat("host", "path"), 256).alias("_known"),
    )
    labels = sorted(r[0] for r in rules.where("host is not null").select(F.size(F.split("host", r"\."))).distinct().collect())
    count = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    suffixes = [F.when(count >= n, F.substring_index("host", ".", -n)) for n in labels] or [F.lit(None).cast("string")]
    suffixes = F.filter(F.array(*suffixes), lambda h: h.isNotNull())
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths] or [F.lit(None).cast("string")]), lambda p: p.isNotNull())
    expressions = parsed.select("host", "path").distinct().select(
        "host", "path", F.explode(F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.sha2(F.concat(h, p), 256))))).alias("_digest")
    )
    fitting = (
        expressions.withColumn("_short", F.left("_digest", F.lit(SHORT)))
        .join(known.withColumn("_short", F.left("_known", F.lit(SHORT))), "_short")
        .where(F.col("_digest") == F.col("_known"))
    )
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("n"), "_host", (F.col("verdict") == "block").alias("b"), "rule", "verdict")).alias("_best")
    )
    return parsed.join(best, ["host", "path"], "left").select(
        *rest, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )
