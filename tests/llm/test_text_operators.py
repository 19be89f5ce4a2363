"""Operators that work text by text, against plain regular expressions and brute force.

All addresses, card numbers, credentials and pages here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitflow.llm import html_text, language, language_model, packing, pii, quality, secrets, url_rules

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
PERSONAL = {
    "email": EMAIL,
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def _is_personal(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
        "card": 13 <= len(digits) <= 19 and pii.luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@pytest.mark.parametrize("alphabet", ["12 .-+@a", "0123456789 -.", "ab@.-12+%é", "+1 ()25.-x"])
def test_personal_data_equals_a_scan_by_regular_expressions(alphabet):
    rng, automaton = random.Random(alphabet), pii.anchors()
    for _ in range(5000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
        want = [(k, m.start(), m.end()) for k, p in PERSONAL.items() for m in re.finditer(p, text) if _is_personal(k, m[0])]
        assert [s for s in pii.find_spans(text, automaton) if s[0] in PERSONAL] == want


def test_personal_data_with_cues_and_redaction(spark):
    text = "Iban: GB82 WEST 1234 5698 7654 32, SSN 123-45-6789, http://joe:pw@x.org/ or a@b.example.com."
    rows = spark.createDataFrame([(text,), (None,), ("",), ("plain",)], "text string")
    got = [r[0] for r in rows.select(pii.redact_personal_data("text")).collect()]
    assert got == ["Iban: [IBAN], SSN [SSN], http://[LOGIN]/ or [EMAIL].", None, "", "plain"]
    assert [len(r[0]) for r in rows.select(pii.personal_data_spans("text")).collect()][1:] == [0, 0, 0]


@pytest.mark.parametrize("cue", ["ssn", "Ssn", "social security number", "Social security number", "SOCIAL SECURITY NUMBER", "Social Security number"])
def test_cues_count_in_any_case(cue):
    # The numbers are made up for the test.
    text = f"İ {cue}: 123-45-6789, iBan GB82 WEST 1234 5698 7654 32"
    assert pii.redact(text, pii.find_spans(text, pii.anchors())) == f"İ {cue}: [SSN], iBan [IBAN]"


def test_secrets_equal_a_scan_by_regular_expressions(spark):
    rng = random.Random(4)
    parts = ["token", "password", "Api_Key", "secret", ":", "=", " ", "'", '"', "é", "😀", "ab12", "AKIA" + "Q7" * 8, "AKIA", "f0" * 12, "TOKEN = ", "longvalue9", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14))), f"o{i % 7}") for i in range(1500)]
    rows += [(9001, None, None), (9001, None, None), (None, "token = abcdef1", "z")]
    rows += [(9100 + n, "".join(f"é😀 token = value{i:05d}" for i in range(n)), "z") for n in (127, 128, 129, 3000)]

    def scan(text):
        found = []
        for rank, (pattern, group, least) in enumerate(SECRETS.values()):
            found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        return sorted(found)

    want = {i: scan(t) for i, t, _ in rows}
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(f.start, f.rank, f.end) for f in r.findings if f.rank < secrets.BASE_KINDS] == want[r.doc_id]


def test_a_credential_in_many_repositories_of_one_owner_is_a_copied_example(spark):
    # The credential is made up for the test.
    rows = [(i, "token = abcdef1", "o") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for most, live in ((5, False), (6, True)):
        found = secrets.find_secrets(docs, few_repositories=most).collect()
        assert [[(f.repositories, f.live) for f in r.findings] for r in found] == [[(6, live)]] * 6


def test_a_credential_of_many_owners_is_a_copied_example(spark):
    shared, own = "ghp_" + "Ab1" * 12, "ghp_" + "Zx9" * 12
    rows = [(i, f"key {shared}", f"o{i}") for i in range(5)] + [(10, f"key {own}", "me"), (11, f"again {own}", "me")]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: [(f.kind, f.owners, f.live) for f in r.findings] for r in got} == {
        **{i: [] for i in range(5)}, 10: [("issued", 1, True)], 11: [("issued", 1, True)]
    }


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices([b"a", b"b"], k=rng.randint(0, 40))
        at: dict = {}
        for i in range(len(words) - 7):
            at.setdefault(tuple(words[i : i + 8]), []).append(i)
        assert quality.repeated_words(words) == len({k for v in at.values() if len(v) > 1 for i in v for k in range(i, i + 8)})


def test_quality_agrees_with_labels_it_never_saw(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    scored = quality.score_quality(spark.read.parquet(f"{base}/documents.parquet"))
    both = scored.where("not base_failed").join(spark.read.parquet(f"{base}/labels.parquet").withColumnRenamed("quality", "good"), "doc_id")
    right = both.agg(F.avg((F.col("kept") == (F.col("good") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x " * 30)], "doc_id bigint, text string")
    assert [r.kept for r in quality.score_quality(odd).collect()] == [False] * 4
    assert quality.score_quality(odd.limit(0)).count() == 0


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=a>Home</a></ul></nav>
<div class="cookie-notice">We bake</div><article><header><h1>News &amp; more</h1></header><p>A first   paragraph that is long enough.<br><p>Short.</p>
<script>var a="</p>";</script><form><input>Ask</form><div id="comments"><p>Nice!</p></div></article><aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p>a <b>c",), ("<nav>x</nav>",)], "html string")
    got = [r[0] for r in rows.select(html_text.extract_main_text("html")).collect()]
    assert got == ["News & more\n\nA first paragraph that is long enough.\n\nShort.", "", "", "a c", ""]


def test_ratios_find_the_article_on_a_page_without_known_names():
    links = "".join(f"<li><a href='/{i}'>go {i}</a></li>" for i in range(20))
    body = "".join(f"<p>{'Some words of a longer story. ' * 8}</p>" for _ in range(5))
    text = html_text.page_text(f"<body><div><ul>{links}</ul></div><div>{body}<p>End.</p></div><div><ul>{links}</ul></div>")
    assert text.count("\n\n") == 5 and text.endswith("End.") and "go 1" not in text


STORY = "Some words of a longer story. " * 8


@pytest.mark.parametrize(
    ("page", "kept", "left_out"),
    [
        (f"<html><head><title>Tab</title><meta charset=utf-8><body><p>{STORY}</p>", ["longer story"], ["Tab"]),
        (f"<title>Tab</title><p>{STORY}</p>", ["longer story"], ["Tab"]),
        (f"<article><header class='entry-header'><h1><a href=a>News</a></h1></header><p>{STORY}</p></article>", ["News", "longer story"], []),
        (
            f"<article><p>{STORY}</p><div class='safety-notice'>Keep it dry.</div><div class=share>On <a href=a>Chirper</a></div></article>",
            ["longer story", "Keep it dry."],
            ["Chirper"],
        ),
        (f"<body><div>{f'<p>{STORY}</p>' * 6}<ul>{'<li>An item of five</li>' * 5}</ul></div>", ["An item of five"], []),
        (f"<body><div>{f'<p>{STORY}</p>' * 6}<ul>{'<li><a href=a>Go there</a></li>' * 9}</ul></div>", ["longer story"], ["Go there"]),
    ],
)
def test_main_text_of_ordinary_page_forms(page, kept, left_out):
    text = html_text.page_text(page)
    assert all(k in text for k in kept) and not any(k in text for k in left_out)


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]


def test_url_rules_equal_brute_force(spark):
    hosts, paths = ["A.Example.org", "example.org", "notexample.org", "x.com", "com", "org:80", ""], ["", "/", "/es/", "/es", "/en/15?q", "/de/a#b", "?/de/"]
    urls = [(f"http://{h}{p}", "x", "y") for h in hosts for p in paths] + [(None, "x", "y"), ("no scheme", "x", "y"), ("no scheme", "x", "y")]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    table = spark.createDataFrame(urls, "url string, rule string, mine string")
    got = url_rules.judge_urls(table, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        m = re.match(r"(?s)(?:.*?)://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fit)[1:] if fit else (None, "allow")))
    assert {r.verdict for r in url_rules.judge_urls(table, rules.limit(0), default="block").collect()} == {"block"}


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 1
    prototypes = language.learn_prototypes(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language.identify_language("text", prototypes).alias("f"))
    assert found.agg(F.avg((F.col("f.lang") == F.col("lang")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert [tuple(r[0]) for r in odd.select(language.identify_language("text", prototypes)).collect()] == [("und", 0.0)] * 3
    assert [tuple(r[0]) for r in odd.select(language.identify_language("text", {})).collect()] == [("und", 0.0)] * 3


def test_long_texts_are_bundled_in_parts():
    text = "the quick brown fox " * 20_000
    long, short = language.text_vectors([text, text[:2000]])
    assert long @ short > 0.99


def test_log_bilinear_model_is_normalised_and_learns_pairs():
    pairs = np.array([[0, 90, 10], [50, 0, 50], [80, 20, 0]])
    before, after = np.nonzero(pairs)
    model = language_model.train_log_bilinear(before, after, pairs[before, after], pairs.sum(axis=0), passes=500_000)
    chances = np.array([[10 ** model.log_chances(np.array([h, c]))[1] for c in range(3)] for h in range(3)])
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)
    assert np.abs(chances - pairs / pairs.sum(axis=1, keepdims=True)).max() < 0.1


def test_language_model_learns_from_every_counted_pair(monkeypatch, spark):
    # 600 made-up words with endings of their own, each once after "so": far rarer than the pair "so so".
    words = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(600)]
    docs = spark.createDataFrame([(1, "so " * 300_000)] + [(2 + i, f"so {w}") for i, w in enumerate(words)], "doc_id bigint, text string")
    learned = []
    train = language_model.train_log_bilinear
    monkeypatch.setattr(language_model, "train_log_bilinear", lambda b, a, n, f: learned.append(n.sum()) or train(b, a, n, f))
    tokens = {r.train_tokens for r in language_model.score_texts(docs, F.lit(False)).select("train_tokens").collect()}
    assert tokens == {int(learned[0])}


def test_words_belong_to_their_longest_known_ending():
    endings = language_model.Endings([b"g", b"ing", b" the", b"e", "é".encode()])
    got = endings.classes_of("The  breathe sing\tring a\né gé xyz".encode()).tolist()
    assert got == [4, 5, 3, 3, 1, 6, 6, 1, 0]
    assert endings.classes_of(None).tolist() == endings.classes_of(b" \n").tolist() == [0]


def test_word_scores_equal_brute_force(spark):
    from collections import Counter
    from math import log10

    texts = [None, "", "a b a", "A\tc", "é É b", "only once", "a b", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    words = [[*(t or "").replace("A", "a").split(), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect():
        mine = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(counts[w] > 0 for w in mine), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in mine))
        assert r.score < 0


def test_order_of_rarer_words_counts(spark, monkeypatch):
    # Made-up language: every rarer word has one of two kinds, told by its last letter, and the kinds take turns between "x" and "y".
    monkeypatch.setattr(language_model, "HEAD", 60)
    rng = random.Random(6)

    def text(first, second):
        return " ".join(f"x {rng.randint(0, 99)}{first} {rng.randint(0, 99)}{second} y" for _ in range(20))

    texts = [text("a", "b") for _ in range(300)]
    texts += [texts[0], re.sub(r"(\d+a) (\d+b)", r"\2 \1", texts[0])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    usual, swapped = language_model.score_texts(docs, F.col("doc_id") >= 300).where("held_out").orderBy("doc_id").collect()
    assert usual.base_score == pytest.approx(swapped.base_score) and usual.n_known == 81
    assert usual.score > swapped.score + 1 and usual.score > usual.base_score


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = [None, "", "a", "a", "<|endoftext|>", "x\x1fy  z", *(" ".join(rng.choices(["word", "the", "\n", "漢字", "it's"], k=rng.randint(1, 3000))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    pieces = packing.pack_documents(docs, path, group_size=20).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        mine = sorted((p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces if p.doc_id == i)
        assert sum((ids for _, ids in mine), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        sizes, room = [rng.randint(1, 20) for _ in range(rng.randint(1, 40))], []
        want = [0] * len(sizes)
        for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            want[i] = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
            room += [20] * (want[i] == len(room))
            room[want[i]] -= sizes[i]
        assert packing.first_fit_decreasing(sizes, 20)[0] == want


@pytest.mark.parametrize("address", ["0" * 5000 + ".1.1.1", "1" * 5000 + ".1.1.1", "0.0.0.0"])
def test_long_digit_runs_do_not_stop_a_text(address):
    found = [s for s in pii.find_spans(address, pii.anchors()) if s[0] == "ip"]
    assert found == ([] if address[0] == "1" else [("ip", 0, len(address))])


def test_broken_pages_do_not_stop_a_job():
    # Made up for the test: markup cut and mixed at random.
    parts = ["<![foo bar", "<![CDATA[x", "<!", "<!DOCTYPE", "<?x", "</", "<a href='", "&#" + "9" * 5000 + ";", "&#x" + "f" * 50, "<p>", "text", ">", "]]>", "<!--", "<li>", "<td>", "\"", "\0", "&amp"]
    rng = random.Random(8)
    for _ in range(10_000):
        html_text.page_text("".join(rng.choices(parts, k=rng.randint(1, 12))))
    assert html_text.page_text("<p>a<![foo bar]>b &#0000000000065;</p>") == "ab A"


@pytest.mark.parametrize(
    "inside, kept",
    [
        ('<ul><li class="ad">Buy<li>Real text</ul>', "Real text"),
        ('<pre>x = 1 <span class="hljs-comment"># why</span></pre>', "x = 1 # why"),
        ('<div class="menu"><p>Soup, then fish.</p></div>', "Soup, then fish."),
    ],
)
def test_article_text_is_kept(inside, kept):
    page = f"<body><article><p>{'An article of some length. ' * 9}</p>{inside}</article></body>"
    assert html_text.page_text(page).split("\n\n")[1:] == [kept]


def test_equal_junk_gets_equal_votes_at_any_length(spark):
    # Made up for the test: words drawn at random from a few dozen.
    rng = random.Random(4)
    texts = [" ".join(f"word{rng.randint(0, 40)}" for _ in range(n)) for n in (400, 1900, 2100, 20_000)]
    counts = quality.quality_counts("text").alias("c")
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(counts).select(quality.rule_votes(F.col("c"))["variety"].alias("v"))
    assert [r.v for r in rows.collect()] == [-1] * 4


def test_base_counts_equal_brute_force():
    rng = random.Random(9)
    for _ in range(2000):
        text = "".join(rng.choices("ab é#$|\n\t\x0b*", k=rng.randint(0, 60)))
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b")]
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        got = dict(zip(quality.COUNTS, quality.text_counts(text.encode())))
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(line in lines[:i] for i, line in enumerate(lines)))
        assert tuple(got[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")) == want


def test_long_hosts_match_rules_in_a_moment(spark):
    host = ".".join(["a"] * 16_000 + ["example", "org"])
    urls = spark.createDataFrame([(f"http://{host}/es/x",), ("http://org/",), ("http://xorg/",)], "url string")
    rules = spark.createDataFrame([("block", "example.org", "/es/"), ("allow", "org", "/")], "verdict string, host string, path string")
    assert {(r.rule, r.verdict) for r in url_rules.judge_urls(urls, rules, default="block").collect()} == {("example.org/es/", "block"), ("org/", "allow"), (None, "block")}
