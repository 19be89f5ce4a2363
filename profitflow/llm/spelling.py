"""Words grouped with their spelling variants, found through a reduced alphabet."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of Latin scripts in one byte of their block.
LETTERS = "A-Za-zÀ-ÿ"
#: Symbols of the reduced alphabet.
SYMBOLS = 8
#: A reduced word is a number in this odd base, modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def _words(least_length: int):
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(pattern.findall((text.as_py() or b"").lower().decode()))  # bytes.lower changes A-Z alone
                if len(counts) > 500_000:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    return count


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of letters with A-Z lower-cased, of ``least_length`` letters and ``least_count`` occurrences or more."""
    words = docs.select(F.col("text").cast("binary")).mapInArrow(_words(least_length), "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def reduced_neighbours(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the reduced neighbours of words of one length, given as a matrix of code points.

    Each letter becomes one of a few symbols, and a word the number that its
    symbols spell; the first rows are the words themselves.  A deletion or
    replacement changes that number by a sum, so every neighbour costs the same
    however long the word is.  Insertions and replacements by a lower symbol are
    left to the word at the other end, for which they are a deletion and a
    replacement by a higher one: between them all words cover the whole
    neighbourhood, and meet each neighbour once.
    """
    with np.errstate(over="ignore"):
        count, length = letters.shape
        symbols = (letters % SYMBOLS + 1).astype(np.uint64)
        power = np.cumprod(np.append(np.uint64(1), np.full(length - 1, BASE, np.uint64)))
        upto = np.cumsum(symbols * power, axis=1, dtype=np.uint64)
        own = upto[:, -1]
        deleted = (upto - symbols * power) + (own[:, None] - upto) * np.uint64(pow(BASE, -1, 1 << 64))
        once = np.ones((count, length), bool)  # any letter of a run of one symbol leaves the same word
        once[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
        rows, keys = [np.arange(count), np.nonzero(once)[0]], [own, deleted[once]]
        for symbol in range(2, SYMBOLS + 1):
            at, place = np.nonzero(symbols < symbol)
            rows.append(at)
            keys.append(own[at] + (np.uint64(symbol) - symbols[at, place]) * power[place])
        return np.concatenate(rows), np.concatenate(keys)


def _keyed(neighbours: bool):
    """(id, key) of every word, or of all its reduced neighbours too."""

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                step = max(1, 100_000 // length)
                for some in np.split(same, range(step, len(same), step)):
                    letters = np.frombuffer("".join(words[some]).encode("utf-32-le"), np.uint32).reshape(-1, length)
                    rows, keys = reduced_neighbours(letters)
                    end = len(rows) if neighbours else len(some)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some][rows[:end]]), pa.array(keys[:end].view(np.int64))], ["id", "key"])

    return keys_of


def near_words(words: DataFrame) -> DataFrame:
    """(id, other) for every pair of words that differ by one edit, in both directions.

    ``words`` has distinct ``word`` values and a unique ``id``.
    """
    spelled, schema = words.select("id", "word"), "id bigint, key bigint"
    own = spelled.mapInArrow(_keyed(False), schema).select("key", F.col("id").alias("other"))
    met = spelled.mapInArrow(_keyed(True), schema).join(own, "key").where(F.col("id") != F.col("other"))
    pairs = met.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()
    near = (
        pairs.join(spelled, "id")
        .join(spelled.select(F.col("id").alias("other"), F.col("word").alias("other_word")), "other")
        .where(F.levenshtein("word", "other_word", 1) == 1)
        .select("id", "other")
    )
    return near.unionByName(near.select(F.col("other").alias("id"), F.col("id").alias("other")))


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), whose words are distinct.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  The form of a word is its most frequent near word (the
    first in code-point order among equals) if that is at least ``ratio`` times
    as frequent, else null; the root is where following forms ends, which is
    the word itself without a form.  ``n_near`` counts its near words.

    Letters are hashed to a few symbols.  Reduced words one edit apart meet in
    one equi-join, and the pairs are then checked on the words themselves.
    Every word meets a number of neighbours that depends on its length alone.
    A null word is left out; an empty table gives no rows.
    """
    words = words.where("word is not null").select("word", "n").checkpoint().withColumn("id", F.monotonically_increasing_id())
    best = (
        near_words(words)
        .join(words.select(F.col("id").alias("other"), F.col("word").alias("form"), F.col("n").alias("form_n")), "other")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    )
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    found = words.join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    # A form is always more frequent than its word, so following forms ends; each round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
