"""Benchmark passages inside training documents, found by winnowed fingerprints."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anything that is not a digit, an ASCII letter or a non-ASCII character.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words in a benchmark window.
WINDOW = 10
#: Words in a fingerprinted gram; grams of any WINDOW words hold a chosen one.
GRAM = 5


def _word_hashes(text: str) -> Column:
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.filter(F.split(folded, BREAKS), lambda w: w != ""), lambda w: F.xxhash64(w))


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, not again for each element that refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _grams(hashes: Column, n: int) -> Column:
    """The hash of every ``n`` words in a row, by position; empty if there are fewer."""

    def of(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(h) - n, F.lit(0)))
        each = F.transform(at, lambda i: F.xxhash64(F.lit(n), *[F.get(h, i + k) for k in range(n)]))
        return F.when(F.size(h) >= n, each).otherwise(F.array().cast("array<bigint>"))

    return _once(hashes, of)


def _winnow(grams: Column, span: int) -> Column:
    """The smallest of every ``span`` grams in a row, each value once."""

    def of(g: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(g) - span, F.lit(0)))
        least = F.transform(at, lambda i: F.least(*[F.get(g, i + k) for k in range(span)]))
        return F.when(F.size(g) > 0, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))

    return _once(grams, of)


def _fitting(table: DataFrame, limit: int) -> DataFrame:
    """``table``, marked for broadcast only if its counted rows are within ``limit``."""
    return F.broadcast(table) if table.count() <= limit else table


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs``.

    A document word is hit if it lies in an occurrence of ten consecutive words
    of a benchmark item, or of a whole item of fewer words; ``items`` are the
    ids, as sorted strings, of the items with such occurrences.  Case of A-Z and
    everything between words is ignored.

    Documents and items are winnowed: of every six neighbouring five-word grams
    the smallest hash is kept, so any ten shared words leave a shared
    fingerprint.  Documents that share one are then compared window by window,
    which extends each hit to its whole span.  Items shorter than a window are
    looked up by grams of their own length, of which there are at most nine.
    Benchmark tables are broadcast only if they have at most
    ``broadcast_rows`` rows, and joined by shuffle otherwise.

    Null and empty texts have no words and no hits; items without words never
    occur; repeated rows each get a row.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _word_hashes("text").alias("h")).where(F.size("h") > 0).checkpoint()
    short = sorted(r[0] for r in items.select(F.size("h").alias("n")).where(F.col("n") < WINDOW).distinct().collect())

    def of_length(hashes: Column, n: int) -> Column:
        return F.transform(_grams(hashes, n), lambda g: F.struct(g.alias("gram"), F.lit(n).alias("length")))

    whole = F.col("h")
    windows = items.where(F.size("h") >= WINDOW).select("item", F.explode(of_length(whole, WINDOW)).alias("w"))
    for n in short:
        windows = windows.unionByName(items.where(F.size("h") == n).select("item", F.explode(of_length(whole, n)).alias("w")))
    windows = _fitting(windows.select("item", "w.gram", "w.length").distinct().checkpoint(), broadcast_rows)

    def prints(hashes: Column, lengths: list[int]) -> Column:
        return _once(hashes, lambda h: F.concat(_winnow(_grams(h, GRAM), WINDOW - GRAM + 1), *[_grams(h, n) for n in lengths]))

    known = items.where(F.size("h") >= WINDOW).select(F.explode(prints(whole, [])).alias("print"))
    known = known.unionByName(items.where(F.size("h") < WINDOW).select(F.explode(F.concat(*[_grams(whole, n) for n in short] or [F.array().cast("array<bigint>")])).alias("print")))
    known = _fitting(known.distinct().checkpoint(), broadcast_rows)

    # Rows with the same id and text have the same result, so both name a document.
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.xxhash64("text").alias("_text"))
    hashed = keyed.select("_id", "_text", _word_hashes("text").alias("h"))
    suspects = hashed.select("_id", "_text", F.explode(prints(F.col("h"), short)).alias("print")).join(known, "print").select("_id", "_text").distinct()

    def by_length(hashes: Column) -> Column:
        return F.array(*[F.struct(F.lit(n).alias("length"), _grams(hashes, n).alias("grams")) for n in (WINDOW, *short)])

    spans = (
        keyed.join(suspects, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"])
        .select("_id", "_text", _word_hashes("text").alias("h"))
        .select("_id", "_text", F.explode(_once(F.col("h"), by_length)).alias("g"))
        .select("_id", "_text", F.col("g.length").alias("length"), F.posexplode("g.grams").alias("at", "gram"))
        .join(windows, ["gram", "length"])
    )
    end = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).alias("to"))

    def cover(state: Column, span: Column) -> Column:
        to = F.greatest(state["to"], span["at"] + span["length"])
        return F.struct((state["hit"] + to - F.greatest(state["to"], span["at"])).alias("hit"), to.alias("to"))

    hits = spans.groupBy("_id", "_text").agg(
        F.aggregate(F.array_sort(F.collect_set(F.struct("at", "length"))), end, cover, lambda s: s["hit"]).alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    words = keyed.select("doc_id", "_id", "_text", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), BREAKS), lambda w: w != "")).cast("bigint").alias("n_words"))
    return words.join(hits, ["_id", "_text"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("_text").alias("text_hash"),
    )
