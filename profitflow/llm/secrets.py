"""Credentials in a corpus, told from copied examples by how many owners share them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Formats of well-known providers, signed web tokens and private keys.
ISSUED = (
    r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|[sr]k_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35}"
    r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{20,}"
)
PRIVATE_KEY = r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----\s+[A-Za-z0-9+/=\s]{40,}"
#: kind, pattern, group that is the credential, its least length.  The first
#: three are always reported; the others only where they belong to few owners.
KINDS = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24), ("issued", ISSUED, 0, 20), ("private_key", PRIVATE_KEY, 0, 60))
BASE_KINDS = 3

#: Matches whose positions are added up together.
BLOCK = 128
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _positions(found: Column) -> Column:
    """(start, end, value) of matches given as (whole, gap, value), where a gap is the text since the match before.

    Appending to an array copies it, so matches are taken in blocks: first the
    start of each block, then the positions inside it.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.size(found), F.lit(BLOCK)), lambda at: F.slice(found, at + 1, BLOCK))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,block:array<struct<whole:string,gap:string,value:string>>>>").alias("done"))

    def place(state: Column, block: Column) -> Column:
        length = F.aggregate(block, F.lit(0), lambda n, m: n + F.length(m["gap"]) + F.length(m["whole"]))
        placed = F.struct(state["at"].alias("at"), block.alias("block"))
        return F.struct((state["at"] + length).alias("at"), F.concat(state["done"], F.array(placed)).alias("done"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["gap"])
        end = begin + F.length(m["whole"])
        span = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def inside(placed: Column) -> Column:
        start = F.struct(placed["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(placed["block"], start, add, lambda s: s["spans"])

    return F.flatten(F.transform(F.aggregate(blocks, nothing, place, lambda s: s["done"]), inside))


def pattern_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern``, left to right without overlaps, as (start, end, value).

    Spark returns matched strings, not positions; the text between matches
    gives those: each match starts after all gaps and matches before it.
    Matches whose value is shorter than ``least`` are dropped.
    """
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.slice(F.split(text, pattern, -1), 1, F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    # A one-element array names the matches, so that they are found once.
    spans = F.transform(F.array(found), _positions)[0]
    return F.filter(spans, lambda s: F.length(s["value"]) >= least)


def candidate_spans(text: Column) -> Column:
    """All candidates of a text as (start, rank, end, value, kind), by start and then kind as listed."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:bigint,kind:string>>")

    def of(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        named = F.transform(
            pattern_spans(text, pattern, group, least),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                F.xxhash64(s["value"]).alias("value"), F.lit(kind).alias("kind"),
            ),
        )
        return F.when(F.regexp_like(text, F.lit(pattern)), named).otherwise(none)

    parts = [of(rank, *kind) for rank, kind in enumerate(KINDS)]
    return F.array_sort(reduce(F.concat, parts))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", few_owners: int = 2, few_repositories: int = 100) -> DataFrame:
    """(doc_id, findings) for every row of ``docs``.

    A finding is (start, rank, end, kind, owners, repositories, live), positions
    in code points.  Candidates are hashed and counted over the whole corpus by
    distinct repository and owner; one found with more than ``few_owners``
    owners, or in more than ``few_repositories`` repositories of any owner, is a
    copied example, any other is live-looking.  Findings of issued
    formats and private keys are reported only if live-looking.

    Null and empty texts have no findings; a null owner or repository counts as
    one more owner or repository; repeated rows are reported each but counted
    once.  The expressions run in the JVM throughout; the texts are read once,
    and only documents' candidates are kept and shuffled.
    """
    found = docs.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("_repository"),
        candidate_spans(F.coalesce("text", F.lit(""))).alias("_spans"),
    ).checkpoint()
    rows = found.withColumn("_row", F.monotonically_increasing_id())  # fixed by the checkpoint
    each = rows.where(F.size("_spans") > 0).select("_row", "_owner", "_repository", F.explode("_spans").alias("s"))
    shared = (
        each.select(F.col("s.value").alias("_value"), "_owner", "_repository").distinct()
        .groupBy("_value", "_owner").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    )
    live = (F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories)
    findings = (
        each.withColumn("_value", F.col("s.value")).join(shared, "_value")
        .where((F.col("s.rank") < BASE_KINDS) | live)
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(F.struct("s.start", "s.rank", "s.end", "s.kind", "owners", "repositories", live.alias("live")))).alias("findings"))
    )
    empty = F.array().cast(findings.schema["findings"].dataType)
    return rows.select("doc_id", "_row").join(findings, "_row", "left").select("doc_id", F.coalesce("findings", empty).alias("findings"))
