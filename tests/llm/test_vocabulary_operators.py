"""Token alignment, spelling variants and toxicity, against brute force and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from profitflow.llm import spelling, token_alignment, toxicity


def _spans(ids, tokens):
    ends = np.cumsum([len(tokens[i]) for i in ids])
    return [(int(end) - len(tokens[i]), int(end), i) for i, end in zip(ids, ends)]


def _aligned(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bytes_a, bytes_b = token_alignment.byte_level_tokens(first.get_vocab()), token_alignment.piece_tokens(second)
    found, counts, best = [], Counter(), Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole:
            a, b = [], []
        a, b = _spans(a, bytes_a), _spans(b, bytes_b)
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ["|".join(",".join(str(i) for s, e, i in side if s >= start and e <= end) for side in (a, b)) for start, end in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
        counts.update(links)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(na, nb, ng, len(li), sum(counts[p] == best[p[1]] for p in li), sum(counts[p] for p in li), digest) for na, nb, ng, li, digest in found]


def test_token_links_equal_brute_force(spark):
    odd = [None, "", " ", "a  b", "\n \n x", "a\n b \n  c", "\tt x\x1cy z\x85 w", "▁", "a ▁x b", "<s> <|endoftext|> <unk>", "x" * 900, "日本語 の 😀 😀😀", "it's we'll 12 5.90", "');\r\n f()", "a\xa0b \xa0 c", " lead ", "\x00 \x00a", "é é ẞ"]
    rng = random.Random(1)
    texts = odd + ["a b"] * 5 + [" ".join(rng.choices(["the", "token", "Überraschung", "ciónes", "it's", "\n", "x", "▁"], k=rng.randint(1, 80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, pairs int").repartition(5)
    want = _aligned(texts)
    for limits in ({}, {"run_links": 300, "fan_in": 3}):
        got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, **limits).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_forgotten_words_are_aligned_again():
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    long, short = token_alignment.PairedEncoder(*files), token_alignment.PairedEncoder(*files)
    short.LIMIT = 20
    rng = random.Random(2)
    for _ in range(30):
        texts = [" ".join(f"w{rng.randint(0, 60)}ing" for _ in range(9)) for _ in range(4)]
        for a, b in zip(long.encode(texts), short.encode(texts)):
            assert long.summary(a) == short.summary(b) and (long.links(a) == short.links(b)).all()
    assert len(short.at) < len(long.at)


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_equal_brute_force(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abiqÀé", k=rng.randint(2, 6))): 10 ** rng.randint(0, 4) + rng.randint(0, 1) for _ in range(700)}
    counts |= {"x" * 3000: 5, "x" * 3001: 500, "x" * 1500 + "y" + "x" * 1499: 1}
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n bigint")
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(words).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    assert spelling.group_spellings(words.limit(0)).count() == 0


def test_words_are_counted_as_whole_runs_of_letters(spark):
    texts = [(None,), ("",), ("Reading reading READING ÉÀreading",), ("éÀreading éÀREADING x1reading2",), ("reads",)]
    got = {tuple(r) for r in spelling.count_words(spark.createDataFrame(texts, "text string")).collect()}
    assert got == {("reading", 4), ("éÀreading", 2)}


def test_toxic_texts_are_told_from_others_by_learned_words(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 5 == 0
        words = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(40)]
        if toxic:  # half of them hold an insult of the lexicon, the others only one of an unknown language
            words[rng.randint(0, 39)] = "idiot" if i % 10 else f"zorg{rng.choice(['a', 'em', 'ulo'])}"
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    rows += [(5000, None, "x"), (5001, "", "x"), (5002, "", "x")]
    docs, labels = spark.createDataFrame(rows, "doc_id bigint, text string, votes string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    held_out = F.col("doc_id") % 3 == 0
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, held_out).collect()}
    assert len(scores) == len(rows) and all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(1200)) and max(scores[i] for i in (5000, 5001, 5002)) < 0.5
    unlabelled = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels.limit(0), held_out).collect()}
    assert unlabelled[5] > 0.5 > unlabelled[1]
    assert toxicity.score_toxicity(docs.limit(0), labels, held_out).count() == 0


def test_correlated_voters_count_less_than_independent_ones():
    rng, n = np.random.default_rng(3), 4000
    truth = rng.random(n) < 0.3

    def voter(hit, false):
        return np.where(rng.random(n) < np.where(truth, hit, false), 1, 0)

    echo = voter(0.6, 0.1)
    reviewed = np.where(rng.random(n) < 0.2, np.where(truth, 1, 2), 0)
    votes = np.column_stack([echo, echo, echo, voter(0.8, 0.05), voter(0.8, 0.05), reviewed])
    model = toxicity.LabelModel(votes, np.ones(n))
    three_echoes, two_witnesses = model.posterior(np.array([[1, 1, 1, 0, 0, 0], [0, 0, 0, 1, 1, 0]]))
    assert three_echoes < 0.5 < two_witnesses
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.93


def test_reviewed_texts_say_what_toxic_means():
    # Insults known only from labels are as common as those of the lexicons, and their texts form a natural group of their own.
    words, heads, kinds = ("learned_words",), ("learned_beginnings",), ("contempt", "disgust", "ridicule")
    counts = [  # voters that say toxic, texts that nobody reviewed, reviewed as toxic, reviewed as clean
        ((), 104_530, 0, 69_727),
        (words + heads, 7_302, 3_303, 1_455),
        (kinds + ("repeated",) + heads, 4_408, 2_894, 0),
        (heads, 2_882, 0, 1_775),
        (words, 935, 0, 637),
        (("contempt", "ridicule", "repeated") + heads, 853, 565, 0),
        (("disgust", "ridicule", "repeated") + heads, 729, 510, 0),
        (kinds + ("repeated",) + words + heads, 422, 0, 0),
    ]
    rows = [(sum(1 << toxicity.VOTERS.index(v) for v in said), label, n) for said, *texts in counts for label, n in zip((-1, 1, 0), texts) if n]
    bits, labels, texts = np.array(rows).T
    votes = toxicity.vote_matrix(bits, labels)
    believed = toxicity.LabelModel(votes, texts.astype(float)).posterior(votes) > 0.5
    assert believed[labels == 1].all() and not believed[labels == 0].any()
