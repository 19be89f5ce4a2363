"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
#: Letters handled at once, and n-gram vectors built at once: these bound memory for texts of any length.
LETTERS_AT_ONCE, GRAMS_AT_ONCE = 200_000, 4096


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@cache
def letter_vector(code: int) -> np.ndarray:
    """The fixed random vector of plus and minus ones that stands for a letter (0 for a gap)."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def letters(text: str) -> np.ndarray:
    """Lower-case letters as code points; whatever lies between words becomes one 0, also at both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[0], np.where(letter_table()[codes], codes, 0), [0]])
    gap = codes == 0
    return codes[~(gap & np.concatenate([[False], gap[:-1]]))]


def bundle(runs: list[np.ndarray]) -> np.ndarray:
    """One vector for each run of letters: the sum of the vectors of its three-letter grams.

    A gram's vector is the product of its letters' vectors, the first rotated
    by two places and the second by one, so order matters.
    """
    owner = np.repeat(np.arange(len(runs)), [max(0, len(r) - 2) for r in runs])
    alphabet, at = np.unique(np.concatenate(runs), return_inverse=True)
    size, ends = len(alphabet), np.cumsum([len(r) for r in runs])
    inner = np.ones(len(at), bool)
    for end in ends:
        inner[max(0, end - 2) : end] = False
    first = np.flatnonzero(inner)
    grams, which = np.unique((at[first] * size + at[first + 1]) * size + at[first + 2], return_inverse=True)
    plain = np.stack([letter_vector(int(c)) for c in alphabet])
    once, twice = np.roll(plain, 1, axis=1), np.roll(plain, 2, axis=1)
    total = np.zeros((len(runs), DIMENSIONS), np.float32)
    order = np.argsort(which, kind="stable")
    cuts = np.searchsorted(which[order], np.arange(0, len(grams) + GRAMS_AT_ONCE, GRAMS_AT_ONCE))
    for k, start in enumerate(range(0, len(grams), GRAMS_AT_ONCE)):
        part, mine = grams[start : start + GRAMS_AT_ONCE], order[cuts[k] : cuts[k + 1]]
        counts = np.bincount(owner[mine] * len(part) + which[mine] - start, minlength=len(runs) * len(part))
        vectors = twice[part // size**2] * once[part // size % size] * plain[part % size]
        total += counts.reshape(len(runs), -1).astype(np.float32) @ vectors.astype(np.float32)
    return total


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vectors of texts; zero for texts without letters."""
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    runs: list[np.ndarray] = []
    owners: list[int] = []
    held = 0

    def add():
        if runs:
            np.add.at(total, owners, bundle(runs))
            runs.clear()
            owners.clear()

    for i, text in enumerate(texts):
        found = letters(text or "")
        for start in range(0, max(0, len(found) - 2), LETTERS_AT_ONCE):
            runs.append(found[start : start + LETTERS_AT_ONCE + 2])
            owners.append(i)
            held += len(runs[-1])
            if held >= LETTERS_AT_ONCE:
                add()
                held = 0
    add()
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            langs, texts = (c.to_pylist() for c in batch.slice(start, 256).columns)
            for lang, vector in zip(langs, text_vectors(texts)):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    for lang, vector in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)], ["lang", "at", "value"])


def learn_prototypes(labelled: DataFrame, texts_per_language: int = 4000, seed: int = 7) -> dict[str, np.ndarray]:
    """A unit prototype vector for each ``lang`` of ``labelled`` (lang, text).

    Texts are bundled with equal weight.  About ``texts_per_language`` texts of
    each language are drawn at random, all if there are fewer; a prototype does
    not get better with more.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, texts_per_language / n) for lang, n in counts.items()}
    parts = labelled.sampleBy("lang", shares, seed).mapInArrow(_summed, "lang string, at int, value double")
    sums: dict[str, np.ndarray] = {lang: np.zeros(DIMENSIONS) for lang in counts}
    for r in parts.groupBy("lang", "at").agg(F.sum("value")).collect():
        sums[r[0]][r[1]] = r[2]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(sums.items()) if v.any()}


def identify_language(text: Column | str, prototypes: dict[str, np.ndarray], unknown: str = "und") -> Column:
    """A struct of the closest language and its cosine (0 to 1) for a text column.

    Null texts, texts without letters and an empty set of prototypes give
    ``unknown`` and 0; of equally close languages the first by name wins.
    """
    names = [*prototypes]
    matrix = np.stack([*prototypes.values()], axis=1).astype(np.float32) if names else None

    @F.arrow_udf("struct<lang:string,score:double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, scores = [], []
            for start in range(0, len(batch), 256):
                vectors = text_vectors(batch.slice(start, 256).to_pylist())
                known = vectors.any(axis=1) if names else np.zeros(len(vectors), bool)
                near = np.clip(vectors @ matrix, 0, 1) if names else np.zeros((len(vectors), 1))
                langs += [names[b] if k else unknown for b, k in zip(near.argmax(axis=1), known)]
                scores += np.where(known, near.max(axis=1), 0).tolist()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return of(text)
