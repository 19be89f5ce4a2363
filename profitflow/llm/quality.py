"""Text quality by weak supervision: rules vote or abstain, and EM learns how far to trust each."""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: Words in which different ones are counted, so that the count does not depend on a text's length.
BLOCK = 500
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_shouts", "n_endings", "n_distinct", "n_odd",
)
COUNTS_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"

_SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#*$%&|<>"
_ODD = b"#*$%&|<>!=+/@[]^_`{}~\\"


def _without(data: bytes, drop: bytes) -> int:
    return len(data.translate(None, drop))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside ``window``-word windows that occur twice or more, first occurrences included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(window + np.minimum(np.diff(starts), window).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text; null counts as empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    upper = len(text) - _without(text, _UPPER)
    lower = len(text) - _without(text, _UPPER.lower())
    return (
        len(words),
        _without(text, _SPACE + _CONTINUATION),
        len(text) - _without(text, _SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        upper,
        upper + lower,
        text.count(b"!"),
        len(text) - _without(text, b".?!"),
        sum(len(set(words[at : at + BLOCK])) for at in range(0, len(words), BLOCK)),
        len(text) - _without(text, _ODD),
    )


def quality_counts(text: Column | str) -> Column:
    """A struct of ``COUNTS`` for a text column."""

    @F.arrow_udf(COUNTS_TYPE)
    def of(texts: pa.Array) -> pa.Array:
        rows = [text_counts(t.as_py()) for t in texts]
        columns = zip(*rows) if rows else [[] for _ in COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))

    return of(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def rule_votes(counts: Column) -> dict[str, Column]:
    """The rules: 1 speaks for a text, -1 against it, 0 abstains.

    Most rules know one kind of poor text and say nothing about others; the
    last one, which looks for characters that prose seldom has, can also speak
    for a text.  A rule abstains where it has nothing to measure.
    """
    c = {name: counts[name].cast("double") for name in COUNTS}

    def share(part: str, whole: str) -> Column:
        return F.when(c[whole] > 0, c[part] / c[whole])

    def against(condition: Column) -> Column:
        return F.when(condition, -1).otherwise(0)

    word_length, sentence = share("word_chars", "n_words"), share("n_words", "n_endings")
    return {
        "symbols": against(share("n_symbols", "n_words") > 0.1),
        "capitals": against(share("n_upper", "n_letters") > 0.3),
        "shouts": against(share("n_shouts", "n_words") > 0.1),
        "repeated_lines": against((c["n_lines"] >= 4) & (share("n_dup_lines", "n_lines") > 0.3)),
        "repeated_words": against(share("n_repeat_words", "n_words") > 0.2),
        "word_length": against(~word_length.between(2.5, 12)),
        "variety": against((c["n_words"] >= 50) & (share("n_distinct", "n_words") < 0.2)),
        "sentences": against(~sentence.between(1.5, 120)),
        "length": against(c["n_words"] < 20),
        "plain": F.when(share("n_odd", "n_words") <= 0.05, 1).when(share("n_odd", "n_words") > 0.2, -1).otherwise(0),
    }


def fit_vote_model(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """EM over counted vote patterns: (prior log-odds, log-likelihood ratio of each rule's votes).

    Every rule has, for good and for poor texts, its own chances of voting for,
    against or abstaining; votes are independent given the quality.  At the start
    one vote against a text outweighs any number for it, and a few made-up votes
    that are mostly right keep rare votes finite; a vote never counts against
    its own meaning, so the classes cannot swap.
    """
    if not patterns:
        return 0.0, []
    rules = len(patterns[0][0])
    votes = np.array([p for p, _ in patterns], int).reshape(-1, rules)
    weight = np.array([n for _, n in patterns], float)
    values = (-1, 0, 1)
    onehot = np.stack([votes == v for v in values], axis=2).astype(float)
    prior = {True: np.array([0.1, 4.0, 4.0]), False: np.array([4.0, 4.0, 1.0])}
    belief = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    odds, ratios = 0.0, np.zeros((rules, 3))
    for _ in range(rounds):
        chance = {}
        for good, share in ((True, belief * weight), (False, (1 - belief) * weight)):
            counted = np.einsum("p,prv->rv", share, onehot) + prior[good]
            chance[good] = counted / counted.sum(axis=1, keepdims=True)
        odds = log(((belief * weight).sum() + 1) / (((1 - belief) * weight).sum() + 1))
        ratios = np.log(chance[True] / chance[False])
        ratios[:, 0], ratios[:, 2] = np.minimum(ratios[:, 0], 0), np.maximum(ratios[:, 2], 0)
        new = 1 / (1 + np.exp(-(odds + np.einsum("prv,rv->p", onehot, ratios))))
        done = np.abs(new - belief).max(initial=0) < 1e-9
        belief = new
        if done:
            break
    return odds, [dict(zip(values, map(float, r))) for r in ratios]


def vote_posterior(votes: dict[str, Column], model: tuple[float, list[dict[int, float]]]) -> Column:
    """The probability of good quality given the votes."""
    odds, ratios = model
    total = F.lit(float(odds))
    for vote, ratio in zip(votes.values(), ratios):
        total = total + F.when(vote == 1, ratio[1]).when(vote == -1, ratio[-1]).otherwise(ratio[0])
    return 1 / (1 + F.exp(-total))


def hard_fail(counts: Column) -> Column:
    """Fewer than 20 words, or over 30 % of the words inside repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def score_quality(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), threshold: float = 0.5) -> DataFrame:
    """(keys..., COUNTS..., votes, quality, base_failed, kept) for every row of ``docs``.

    The vote patterns of all documents are counted (at most three to the number
    of rules of them, which bounds what reaches the driver), EM estimates each
    rule's accuracy from their agreement without labels, and a document is kept
    if its posterior probability of good quality is at least ``threshold`` and
    it does not fail the hard limits.  Null and empty texts have no words and
    fail; repeated rows are scored alike; an empty table gives no rows.
    """
    counted = docs.select(*keys, quality_counts("text").alias("_counts")).checkpoint()
    votes = rule_votes(F.col("_counts"))
    patterns = counted.groupBy(*[v.alias(n) for n, v in votes.items()]).count().collect()
    model = fit_vote_model(sorted((tuple(r[:-1]), r[-1]) for r in patterns))
    quality = vote_posterior(votes, model)
    failed = hard_fail(F.col("_counts"))
    return counted.select(
        *keys,
        "_counts.*",
        F.struct(*[v.alias(n) for n, v in votes.items()]).alias("votes"),
        quality.alias("quality"),
        failed.alias("base_failed"),
        (~failed & (quality >= threshold)).alias("kept"),
    )
