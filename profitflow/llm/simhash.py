"""Near-duplicate documents by SimHash: exact search over tiles of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitflow.operators.components import connected_components

SEED = 42
#: Fingerprints in a tile: bounds the arrays one comparison holds.
TILE = 4096
#: A fingerprint is four words of 16 bits; their population counts name its cell.
WORDS, WORD_BITS, BASE = 4, 16, 32


def text_fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for at in range(0, total, 8192):
        part = words[at : at + 8192 + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The SimHash of a text column; null and empty texts give 0.

    A-Z are lower-cased, words are runs without ASCII white space, shingles are
    hashed with seeded XXH64, and a bit is set if more than half of the hashes
    (repeats included) set it.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Indices of links that connect the same nodes as all links (i, j), and at most n - 1 of them."""
    label, chosen = np.arange(n), []
    while True:
        a, b = label[i], label[j]
        open_ = np.flatnonzero(a != b)
        if not len(open_):
            return np.concatenate(chosen) if chosen else open_
        high, low = np.maximum(a, b)[open_], np.minimum(a, b)[open_]
        roots, first = np.unique(high, return_index=True)
        chosen.append(open_[first])
        parent = np.arange(n)
        parent[roots] = low[first]
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        label = parent[label]


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles at ``radius`` or fewer differing bits, thinned to a spanning forest."""
    left, right = [], []
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    for start in range(0, len(a), 256):
        near = np.bitwise_count(a[start : start + 256, None] ^ b[None, :]) <= radius
        i, j = np.nonzero(near)
        i, j = at[i + start], at[j + len(a)]
        keep = spanning_links(i, j, len(nodes))
        left.append(nodes[i[keep]])
        right.append(nodes[j[keep]])
    return np.concatenate(left), np.concatenate(right)


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                left, right = tile_links(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), radius)
                if len(left):
                    yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], ["a", "b"])

    return compare


def fingerprint_links(fingerprints: DataFrame, radius: int = 2, tile: int = TILE) -> DataFrame:
    """(a, b) pairs that connect all of the distinct ``fingerprint`` values within ``radius`` bits.

    Fingerprints are cut into tiles by the population counts of their four
    16-bit words, and every cell of equal counts into blocks of about ``tile``
    values.  Two fingerprints within the radius differ by at most the radius in
    the sum of these counts, so only tile pairs within it are compared; each
    pair is compared exactly, by exclusive-or and bit counts.  The cell table
    has at most 17^4 rows however large the input, which bounds its broadcast.
    """
    words = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(WORDS)]
    cell = sum(((w + radius).cast("bigint") * BASE**k for k, w in enumerate(words)), F.lit(0).cast("bigint"))
    cells = fingerprints.select("fingerprint", cell.alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("blocks")).checkpoint()
    tiles = (
        cells.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int").alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .checkpoint()
    )
    steps = [d for d in product(range(-radius, radius + 1), repeat=WORDS) if sum(map(abs, d)) <= radius]
    steps = [s for s in (sum(x * BASE**k for k, x in enumerate(d)) for d in steps) if s >= 0]
    near = (
        tiles.select(F.col("cell").alias("own"), F.col("block").alias("own_block"), F.col("members").alias("a"),
                     F.explode(F.array(*[F.col("cell") + F.lit(s) for s in steps])).alias("cell"))
        .join(F.broadcast(sizes), "cell")
        .select("own", "own_block", "a", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        .where((F.col("own") != F.col("cell")) | (F.col("own_block") <= F.col("block")))
    )
    pairs = near.join(tiles.withColumnRenamed("members", "b"), ["cell", "block"]).select("a", "b")
    return pairs.mapInArrow(_compare(radius), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, keys: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, keys..., fingerprint, group, component_id) for every row of ``docs``.

    Documents whose SimHash values differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included (null only if every row of the group has a null id); ``group`` tells
    groups apart even where different texts share an id.  Equal
    fingerprints are handled as one, so a large group of copies costs one node.
    Null and texts without words have fingerprint 0 and group like any other;
    repeated rows each get a row.
    ``keys`` names further columns of ``docs`` to carry along.
    """
    marked = docs.select("doc_id", *keys, fingerprint("text", shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), radius), "a", "b")
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", F.col("component").alias("group"), "component_id")
    return marked.join(named, "fingerprint").select("doc_id", *keys, "fingerprint", "group", "component_id")
