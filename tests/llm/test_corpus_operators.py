"""Operators that compare documents with each other or with a benchmark, against brute force."""

import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from profitflow.llm.decontaminate import benchmark_hits
from profitflow.llm.simhash import fingerprint_links, near_duplicate_groups, text_fingerprint
from profitflow.operators.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text):
    return WORD.findall((text or "").translate(FOLD))


def _hits(text, windows):
    words, hit, items = _words(text), set(), set()
    for size in {len(w) for w in windows}:
        for at in range(len(words) - size + 1):
            if found := windows.get(tuple(words[at : at + size])):
                items |= found
                hit |= set(range(at, at + size))
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_benchmark_hits_equal_brute_force(spark, broadcast_rows):
    rng, vocabulary = random.Random(5), ["a", "B", "c9", "é", "D"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 4, 9, 10, 12, 15])))) for i in range(12)]
    items += [(99, None), (98, "!!"), (3, "a a a b")]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(250)]
    docs += [(None, None), (5, "a B c9"), (5, "a B c9"), (400, f"{items[4][1]} x {items[4][1]}")]
    windows: dict = {}
    for i, text in items:
        words = _words(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(str(i))
    got = benchmark_hits(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"), broadcast_rows
    ).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted((str(i), *_hits(t, windows)) for i, t in docs)


def test_fingerprint_of_a_text():
    words = "A b  c\td e".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(b"A b  c\td e") % 2**64 == want
    assert text_fingerprint(b"Two words") % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert text_fingerprint(None) == text_fingerprint(b" \n") == 0


@pytest.mark.parametrize("tile", [4096, 20])
def test_links_connect_exactly_the_near_fingerprints(spark, tile):
    rng = np.random.default_rng(1)
    seeds = rng.integers(-(2**63), 2**63, 150, dtype=np.int64)
    near = [int(np.int64(s) ^ np.int64(1 << int(b))) for s in seeds[:60] for b in rng.integers(0, 63, 6)]
    values = sorted({0, -1, 3, *map(int, seeds), *near})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    got = {r.node: r.component for r in connected_components(fingerprint_links(table, 2, tile), "a", "b").collect()}
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if ((a ^ b) % 2**64).bit_count() <= 2 and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: got.get(v, v) for v in values} == {v: root(v) for v in values}


def test_groups_of_odd_documents(spark):
    docs = [(7, "one two three four"), (3, "One two  three four"), (9, "else"), (None, None), (4, ""), (9, "else"), (9, "another text here")]
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("3", 3), ("4", 4), ("7", 3), ("9", 9), ("9", 9), ("9", 9), ("None", 4)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_pipeline_decisions_take_effect(spark, tmp_path):
    # Made-up documents: a good text with an address, its copy, a shouted one, a short one and a leaked passage.
    rng = random.Random(8)

    def prose(seed):
        rng.seed(seed)
        syllables = ["ri", "sto", "wal", "der", "gre", "lig", "of", "sel", "dom", "ver"]
        return " ".join(" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(9)) + "." for _ in range(12))

    passage = "what is the height of the tallest tower in the old harbour town"
    texts = {1: prose(1) + " Write to ann@mail.example.com today.", 2: prose(2), 5: prose(3).upper().replace(".", "!!!"), 6: "too short", 7: f"{prose(4)} {passage}"}
    texts[3] = texts[2]
    rows = [(i, t, "en", "s", len(t), True) for i, t in texts.items()] + [(2, texts[2], "en", "s", 1, True), (8, None, None, None, None, None)]
    base = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{base}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, base).write.parquet(f"{base}/{number}")
        after = spark.read.parquet(f"{base}/{number}")
        assert after.columns == docs.columns
        docs = after
        seen.append(sorted(r.doc_id for r in docs.collect()))
    assert seen == [[1, 2, 2, 3, 7], [1, 2, 7], [1, 2], [1, 2]]
    assert docs.where(F.col("text").contains("[EMAIL]")).count() == 1
    pieces = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in pieces.collect()} == {1, 2}
