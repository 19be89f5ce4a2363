"""Texts scored by a log-bilinear language model over corpus-wide word counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for the end of a text, and for what comes before its first word.
END = b""
#: Bytes of the longest ending that can be a class; the space before a word is one of them.
LONGEST = 5
#: Most frequent words whose counts are sent to every task; the counts of all others are joined.
HEAD = 131_072
#: Added to every count.
SMOOTH = 0.1


def _tokens(text: bytes | None) -> list[bytes]:
    words = (text or b"").lower().split()
    words.append(END)
    return words


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows():
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(_tokens(text.as_py()))
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``texts`` (a binary column): every word, and the end of each text."""
    return texts.mapInArrow(_counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Endings:
    """Classes of words: 0 is the end of a text, 1 holds words without a known ending, then one for each ending.

    A word belongs to its longest known ending.  The space before a word counts
    as a part of it, so a short frequent word is an ending, and a class, of its own.
    """

    def __init__(self, endings: list[bytes]):
        self.size = len(endings) + 2
        codes = np.array([int.from_bytes(e[::-1], "little") for e in endings], np.int64)
        self.bits = max(16, (64 * self.size).bit_length())
        self.codes, self.classes = np.full(1 << self.bits, -1, np.int64), np.ones(1 << self.bits, np.int32)
        for at, code, number in zip(self._slots(codes).tolist(), codes.tolist(), range(2, self.size)):
            if self.codes[at] < 0:  # two endings in one slot are rare; the more frequent one keeps it
                self.codes[at], self.classes[at] = code, number

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return ((codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def classes_of(self, text: bytes | None) -> np.ndarray:
        """The class of every word of a text, and 0 for its end."""
        data = np.frombuffer(b" " * LONGEST + (text or b"").lower() + b" ", np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        last = np.flatnonzero(~space[:-1] & space[1:])
        code, inside, found = np.zeros(len(last), np.int64), np.ones(len(last), bool), np.ones(len(last) + 1, np.int32)
        for back in range(LONGEST):
            begun = space[last - back]
            code |= np.where(inside, np.where(begun, 32, data[last - back]).astype(np.int64) << (8 * back), 0)
            inside &= ~begun
            slots = self._slots(code)
            found[:-1] = np.where(self.codes[slots] == code, self.classes[slots], found[:-1])
        found[-1] = 0
        return found


def common_endings(counts: DataFrame, distinct: int) -> list[bytes]:
    """The most frequent endings of all counted words; their number grows with the root of the vocabulary."""
    word = F.concat(F.lit(b" "), F.col("word"))
    sizes = F.sequence(F.lit(1), F.least(F.octet_length(word), F.lit(LONGEST)))
    ending = F.explode(F.transform(sizes, lambda n: F.substring(word, -n, n)))
    found = counts.where(F.col("word") != F.lit(END)).select(ending.alias("ending"), "n").groupBy("ending").agg(F.sum("n").alias("n"))
    return [bytes(r[0]) for r in found.orderBy(F.desc("n"), "ending").limit(64 + 2 * int(distinct**0.5)).select("ending").collect()]


def _class_sizes(endings):
    """(class, n, words) of counted words: occurrences and distinct words of each class."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = endings.value
        n, words = np.zeros(known.size, np.int64), np.zeros(known.size, np.int64)
        for batch in batches:
            spelled = batch.column(0).to_pylist()
            # Words hold no white space, so as one text they keep their order; the end of texts has no letters.
            classes, counts = known.classes_of(b" ".join(spelled))[:-1], batch.column(1).to_numpy()
            real = np.array([w != END for w in spelled], bool)
            np.add.at(n, classes, counts[real])
            np.add.at(words, classes, 1)
            n[0] += counts[~real].sum()
            words[0] += (~real).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(known.size)), pa.array(n), pa.array(words)], ["class", "n", "words"])

    return sizes


def _class_pairs(endings):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = endings.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                texts = [known.classes_of(t.as_py()).astype(np.int64) for t in batch.column(0).slice(at, 1000)]
                keys = [np.append(0, now[:-1]) * known.size + now for now in texts]
                seen, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["pair", "n"])

    return pairs


@dataclass(frozen=True)
class LogBilinear:
    """log10 P(class | class before it) = given[before] . following[class] + bias[class] - norm[before]."""

    given: np.ndarray
    following: np.ndarray
    bias: np.ndarray
    norm: np.ndarray

    def log_chances(self, classes: np.ndarray) -> np.ndarray:
        """log10 of the chance of each class of a text, given the one before it."""
        before = np.append(0, classes[:-1])
        return np.einsum("ij,ij->i", self.given[before], self.following[classes]) + self.bias[classes] - self.norm[before]


def train_log_bilinear(
    before: np.ndarray, after: np.ndarray, n: np.ndarray, frequency: np.ndarray, dimensions: int = 16, noise: int = 10, passes: int = 400, seed: int = 5
) -> LogBilinear:
    """Vectors that tell counted pairs of classes from ``noise`` times as many made-up ones (noise-contrastive estimation).

    Every counted pair is learned from, with its full count: a pair is visited in
    proportion to it, about ``passes`` visits for each class, and a rarer one once
    with less weight.  Noise is drawn by the classes' own frequencies.  Normalisers are then summed over all classes, a
    block of rows at a time, so memory grows with the classes, not with their pairs.
    """
    size, rng = len(frequency), np.random.default_rng(seed)
    share = (frequency + 1) / (frequency + 1).sum()
    given, following = rng.normal(0, 0.1, (2, size, dimensions)).astype(np.float32)
    bias = np.log(share).astype(np.float32)
    slopes = [np.full(a.shape, 1e-2, np.float32) for a in (given, following, bias)]
    drawn_noise = np.cumsum(share)
    wanted = n * (size * passes / max(1, n.sum()))
    times = np.ceil(wanted).astype(np.int64)
    weight = (wanted / np.maximum(1, times)).astype(np.float32)
    visits = rng.permutation(np.repeat(np.arange(len(n)), times))
    batch = 4096
    for start in range(0, len(visits), batch):
        at = visits[start : start + batch]
        made_up = np.minimum(np.searchsorted(drawn_noise, rng.random(batch // 8)), size - 1)
        h, c = before[at], after[at]
        # One set of made-up classes serves the whole batch: a matrix product instead of single pairs.
        u, v, w = given[h], following[c], following[made_up]
        real = weight[at] / (1 + np.exp((u * v).sum(axis=1) + bias[c] - np.log(noise * share[c])))
        false = weight[at, None] / (1 + np.exp(np.log(noise * share[made_up]) - bias[made_up] - u @ w.T)) * (noise / len(made_up))
        moves = (
            (given, slopes[0], h, real[:, None] * v - false @ w),
            (following, slopes[1], np.append(c, made_up), np.concatenate([real[:, None] * u, -false.T @ u])),
            (bias, slopes[2], np.append(c, made_up), np.append(real, -false.sum(axis=0))),
        )
        for weights, seen, rows, slope in moves:
            order = np.argsort(rows, kind="stable")
            each, first = np.unique(rows[order], return_index=True)
            total = np.add.reduceat(slope[order], first, axis=0).astype(np.float32)
            seen[each] += total**2
            weights[each] += np.float32(0.1) * total / np.sqrt(seen[each])
    norm = np.empty(size, np.float32)
    for at in range(0, size, 512):
        scores = given[at : at + 512] @ following.T + bias
        top = scores.max(axis=1)
        norm[at : at + 512] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
    tenth = np.float32(1 / np.log(10))
    return LogBilinear(given, following * tenth, bias * tenth, norm * tenth)


def _scored(model):
    """A text's scalars with its first rare word, and a row for each further one; ``row`` tells texts apart."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, chances, inside, head = model.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text, doc_id, held_out in zip(*(c.to_pylist() for c in part.columns)):
                    words, classes = _tokens(text), endings.classes_of(text)
                    known = np.fromiter((head.get(w, 0) for w in words), np.int64, len(words))
                    rare = Counter(words[i] for i in np.flatnonzero(known == 0).tolist())
                    known = known[known > 0]
                    scalars = (
                        doc_id, held_out, len(words), len(known), float(np.log10(known + SMOOTH).sum()),
                        float((chances.log_chances(classes) - inside[classes]).sum(dtype=np.float64)),
                    )
                    # A text without rare words gets one that no text can hold.
                    for word, times in rare.items() or [(b" %d" % row, 0)]:
                        rows.append((row, *scalars, word, times))
                        scalars = (None,) * 6
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)

    return score


_TYPES = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.int64())
_NAMES = ("row", "doc_id", "held_out", "n_tokens", "head_tokens", "head_base", "context", "word", "times")
_SCORED = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, head_tokens bigint, head_base double, context double, word binary, times bigint"


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Words are runs without ASCII white space, with A-Z lower-cased; each text
    ends with one more token.  All rows where ``held_out`` is false are learned
    from.  ``base_score`` is the smoothed unigram log10 probability.  ``score`` is
    the model's: the probability of each token's class after the class before
    it, times that of the word among its class.

    Every word, frequent, rare or never seen, belongs to the class of its
    longest common ending, which a task can tell from the word alone.  The
    number of classes grows with the root of the vocabulary, so their neighbouring
    pairs, all of whose counts reach the driver, are at most a few for each
    distinct word.  Tasks hold a vector and a normaliser for each class and the
    counts of the ``HEAD`` most frequent words; the counts of other words are
    joined, one row for each text and word.

    Null and empty texts are one end token; repeated rows are learned from and
    scored each; if nothing can be learned from, no word is known.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col("text").cast("binary").alias("_text"), F.col("doc_id").cast("bigint").alias("doc_id"), held_out.alias("held_out"))
    training = rows.where(~F.col("held_out")).select("_text")
    counts = word_counts(training).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    head = dict(zip(top.column("word").to_pylist(), top.column("n").to_pylist()))

    endings = Endings(common_endings(counts, distinct))
    shared = context.broadcast(endings)
    sizes = counts.mapInArrow(_class_sizes(shared), "class bigint, n bigint, words bigint").groupBy("class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    sizes = sizes.toArrow().sort_by("class")
    n, words = np.zeros(endings.size), np.zeros(endings.size)
    n[sizes.column("class").to_numpy()], words[sizes.column("class").to_numpy()] = sizes.column("n").to_numpy(), sizes.column("words").to_numpy()

    pairs = training.mapInArrow(_class_pairs(shared), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.toArrow().sort_by("pair")
    at = pairs.column("pair").to_numpy()
    model = train_log_bilinear(at // endings.size, at % endings.size, pairs.column("n").to_numpy(), n)

    inside = np.log10(n + SMOOTH * (words + 1))
    found = rows.mapInArrow(_scored(context.broadcast((endings, model, inside, head))), _SCORED)
    found = found.join(counts.withColumnRenamed("n", "_n"), "word", "left")
    seen = F.coalesce("_n", F.lit(0))
    texts = found.groupBy("row").agg(
        *[F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "head_tokens", "head_base", "context")],
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("rare_tokens"),
        F.sum(F.col("times") * F.log10(seen + SMOOTH)).alias("rare_base"),
    )
    log_all = float(np.log10(tokens + SMOOTH * (distinct + 1)))
    base = F.col("head_base") + F.col("rare_base")
    return texts.select(
        "doc_id", "held_out", "n_tokens", (F.col("head_tokens") + F.col("rare_tokens")).alias("n_known"),
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (base - F.col("n_tokens") * log_all).alias("base_score"), (base + F.col("context")).alias("score"),
    )
