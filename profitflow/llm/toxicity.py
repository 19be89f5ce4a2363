"""Toxic texts by weak supervision: many voters, a model of their accuracy and correlation, and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Insults of four languages by kind.  Each kind is a voter.
LEXICONS = {
    "contempt": "idiot idiots idiotic moron morons imbecile stupid dumb dimwit fool idiotin trottel dummkopf dumm blöd crétin imbécile débile stupide idiote idiota imbécil estúpido estúpida tonto",
    "disgust": "scum vermin trash garbage filth filthy disgusting repulsive abschaum dreck ekelhaft widerlich ordure racaille dégoûtant immonde basura escoria asqueroso asquerosa",
    "ridicule": "loser losers clown pathetic worthless useless failure versager wertlos erbärmlich minable nul pathétique perdedor patético patética inútil",
    "abuse": "bastard bitch asshole fuck fucking shit arschloch scheiße hurensohn connard salope merde cabrón puta mierda",
}
ADDRESS = frozenset("you your youre du dich dein ihr tu toi vous ton votre tú usted vosotros".split())
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of words that are learned as cues besides whole words.
BEGINNINGS = range(4, 9)
#: Voters in the order of their votes; all but the last two only ever vote that a text is toxic.
VOTERS = (*LEXICONS, "addressed", "repeated", "learned_words", "learned_beginnings", "calm", "reviewed")
#: A text with this many insults has the vote of "repeated".
REPEATED = 3
#: The end of a cue that stands for a whole word.
END = "$"


def _features(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return {w + END for w in words}.union(*({w[:n] for w in words if len(w) >= n} for n in BEGINNINGS))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cue, toxic, clean): how many labelled texts hold each word and beginning."""
    counts = {True: Counter(), False: Counter()}

    def rows():
        cues = list(counts[True].keys() | counts[False].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(cues, pa.string()), *(pa.array([counts[label][c] for c in cues], pa.int64()) for label in (True, False))], ["cue", "toxic", "clean"]
        )

    for batch in batches:
        for text, toxic in zip(*batch.columns):
            counts[toxic.as_py()].update(_features(text.as_py()))
            if sum(map(len, counts.values())) > 1_000_000:
                yield rows()
                counts = {True: Counter(), False: Counter()}
    yield rows()


def learn_cues(labelled: DataFrame, most: int = 20_000, least_texts: int = 5, least_gain: float = 1.5) -> list[str]:
    """Words (ending in ``$``) and beginnings of words that toxic texts hold far more often than others.

    ``labelled`` has ``text`` and a boolean ``toxic``.  A cue is surely, and not
    only by chance, ``e ** least_gain`` times as frequent in toxic texts.
    """
    n = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    counted = labelled.select("text", "toxic").mapInArrow(_counted, "cue string, toxic bigint, clean bigint")
    toxic, clean = F.sum("toxic") + 0.5, F.sum("clean") + 0.5
    gain = F.log(toxic / (n["toxic"] + 1)) - F.log(clean / (n["clean"] + 1)) - 1.64 * F.sqrt(1 / toxic + 1 / clean)
    cues = counted.groupBy("cue").agg(gain.alias("gain"), F.sum("toxic").alias("texts"))
    cues = cues.where((F.col("texts") >= least_texts) & (F.col("gain") >= least_gain)).orderBy(F.desc("gain"), "cue").limit(most)
    return [r[0] for r in cues.select("cue").collect()]


class CueReader:
    """Finds cues in texts: insults of the lexicons, then learned words and beginnings."""

    def __init__(self, learned: list[str]):
        listed = {w + END: kind for kind, words in enumerate(LEXICONS.values()) for w in words.split()}
        self.insults = frozenset(c.removesuffix(END) for c in listed)
        learned = [c for c in learned if c not in listed]
        self.cues = [*listed, *learned]
        self.kinds = [*listed.values(), *(len(LEXICONS) + 2 + (not c.endswith(END)) for c in learned)]
        self.at = {c: i for i, c in enumerate(self.cues)}
        self.heads = {c.rstrip(END)[: BEGINNINGS[0]] for c in self.cues}

    def read(self, text: str | None) -> tuple[list[int], int]:
        """(positions of the cues that a text holds, its votes as a bit for each voter but the last two)."""
        words = WORD.findall((text or "").lower())
        at, votes = set(), 0
        for word in set(words):
            if word[: BEGINNINGS[0]] in self.heads:
                for cue in (word + END, *(word[:n] for n in BEGINNINGS if n <= len(word))):
                    if (i := self.at.get(cue)) is not None:
                        at.add(i)
                        votes |= 1 << self.kinds[i]
        if votes & ((1 << len(LEXICONS)) - 1):
            places = [i for i, w in enumerate(words) if w in self.insults]
            near = any(ADDRESS.intersection(words[max(0, i - 4) : i + 4]) for i in places)
            votes |= near << len(LEXICONS) | (len(places) >= REPEATED) << (len(LEXICONS) + 1)
        return sorted(at), votes


def _read(reader):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = reader.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                cues, votes = zip(*(known.read(t.as_py()) for t in part.column(0)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(cues, pa.list_(pa.int32())), pa.array(votes, pa.int32())], [*part.schema.names[1:], "cues", "votes"]
                )

    return read


def vote_matrix(votes: np.ndarray, reviewed: np.ndarray) -> np.ndarray:
    """Votes of all ``VOTERS`` as 0 (abstains), 1 (toxic) or 2 (clean); ``reviewed`` is -1 where nobody labelled the text."""
    said = votes[:, None] >> np.arange(len(VOTERS) - 2) & 1
    calm = np.where(votes == 0, 2, 0)
    return np.column_stack([said, calm, np.select([reviewed == 1, reviewed == 0], [1, 2], 0)])


class LabelModel:
    """How votes come about in toxic and in clean texts, learned without knowing which are which.

    In each of the two classes every voter has its own chances of voting, given
    the vote of one other voter: the one with which it agrees most beyond what
    the class explains.  These pairs form a tree, so correlated voters do not
    count as independent witnesses.

    Reviewed texts keep the class that the reviewer gave while the chances are
    learned.  So the classes mean what the labels mean, however many texts
    without a label fall into other natural groups.
    """

    def __init__(self, votes: np.ndarray, weight: np.ndarray, steps: int = 50):
        toxic, clean = (votes == 1).any(axis=1), (votes == 2).any(axis=1)
        belief = np.select([toxic & ~clean, toxic], [0.9, 0.5], 0.05)
        reviewed = [votes[:, -1] == 1, votes[:, -1] == 2]
        belief = np.select(reviewed, [1.0, 0.0], belief)
        onehot = (votes[:, :, None] == np.arange(3)).astype(float)
        for _ in range(steps):
            shares = np.stack([belief * weight, (1 - belief) * weight])
            self.odds = float(np.log((shares[0].sum() + 1) / (shares[1].sum() + 9)))
            # Chances of every pair of votes in each class: class, voter, its vote, other voter, its vote.
            pairs = np.einsum("cp,pia,pjb->ciajb", shares, onehot, onehot, optimize=True)
            self.parent, self.chance = self._tree(pairs)
            new = np.select(reviewed, [1.0, 0.0], self.posterior(votes))
            if np.abs(new - belief).max(initial=0) < 1e-6:
                break
            belief = new

    @staticmethod
    def _tree(pairs: np.ndarray) -> tuple[list[int], np.ndarray]:
        voters = pairs.shape[1]
        # Before any text is seen, voters mostly abstain and are right more often than wrong.
        start = np.array([[6.0, 2.0, 0.2], [6.0, 0.2, 2.0]])
        single = np.einsum("ciaia->cia", pairs) + start[:, None, :]
        single /= single.sum(axis=2, keepdims=True)
        apart = single[:, :, :, None, None] * single[:, None, None, :, :]
        joint = (pairs + apart) / (pairs + apart).sum(axis=(2, 4), keepdims=True)
        size = pairs.sum(axis=(2, 4))[:, 0, 0] + 1
        shared = np.einsum("c,ciajb->ij", size / size.sum(), joint * np.log(joint / apart))
        parent, inside = [-1] * voters, {voters - 1}
        while len(inside) < voters:
            i, j = max(((i, j) for i in range(voters) if i not in inside for j in inside), key=lambda p: shared[p])
            parent[i] = j
            inside.add(i)
        chance = np.zeros((2, voters, 3, 3))  # class, voter, vote of its parent, its vote
        for i, j in enumerate(parent):
            # A few made-up texts in which the voter does not heed its parent keep rare combinations finite.
            given = single[:, i, None, :].repeat(3, axis=1) if j < 0 else np.swapaxes(pairs[:, i, :, j, :], 1, 2) + 4 * single[:, i, None, :]
            chance[:, i] = given / given.sum(axis=2, keepdims=True)
        return parent, chance

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are toxic."""
        total = np.full(len(votes), self.odds)
        for i, j in enumerate(self.parent):
            above = votes[:, j] if j >= 0 else np.zeros(len(votes), int)
            total += np.log(self.chance[0, i, above, votes[:, i]] / self.chance[1, i, above, votes[:, i]])
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def fit_linear(cues: list[list[int]], target: np.ndarray, size: int, penalty: float = 2.0, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on the cues that texts hold; the last one is the bias."""
    rows = np.repeat(np.arange(len(cues)), [len(c) for c in cues])
    columns = np.fromiter((i for c in cues for i in c), np.int64, len(rows))
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    weights[-1] = -2.0
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(rows, weights[columns], len(cues))
        error = 1 / (1 + np.exp(-score.clip(-30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows], size) + penalty * weights[:-1] / 10, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def _drawn(rows: int, total: int) -> Column:
    """Whether a document is among about ``rows`` of ``total``, the same ones in every run."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / max(1, total)))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, fit_rows: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score) for every row of ``docs``; ``score`` is the probability that the text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of the texts; those
    of texts where ``held_out`` is true are never used.  From about
    ``fit_rows`` labelled texts, words and beginnings of words are learned that
    mark toxic ones.  With the lexicons and patterns they are the voters; a
    reviewer's label is one more vote.  The votes of all texts not held out are
    counted, and a label model estimates from them how accurate and how
    correlated the voters are.  A linear classifier, trained on the model's
    posterior of those ``fit_rows`` texts, gives the score, which depends on the
    text alone.

    Null and empty texts score like texts without any cue.  Repeated rows each
    get a row.  Without any labels the lexicons and patterns alone are learned
    from, and the classifier is trained on as many texts drawn from all; an
    empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select("text", F.col("doc_id").cast("bigint").alias("doc_id"), held_out.alias("held_out"))
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    known = known.agg((F.max("toxic") > 0).alias("toxic"))
    labelled = rows.where(~F.col("held_out")).select("doc_id").join(known, "doc_id").checkpoint()
    known_rows = labelled.count()
    sample = F.broadcast(labelled.where(_drawn(fit_rows, known_rows)).distinct())  # about fit_rows rows
    texts = rows.where(~F.col("held_out")).join(sample, "doc_id").select("text", "toxic").dropDuplicates(["text"])
    reader = CueReader(learn_cues(texts))

    found = rows.mapInArrow(_read(context.broadcast(reader)), "doc_id bigint, held_out boolean, cues array<int>, votes int").checkpoint()
    learned = found.where(~F.col("held_out")).join(known, "doc_id", "left").withColumn("reviewed", F.coalesce(F.col("toxic").cast("int"), F.lit(-1)))
    counted = np.array(learned.groupBy("votes", "reviewed").count().orderBy("votes", "reviewed").collect(), np.int64).reshape(-1, 3)
    model = LabelModel(vote_matrix(counted[:, 0], counted[:, 1]), counted[:, 2].astype(float))

    if known_rows:
        fitted = learned.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    else:
        fitted = learned.where(_drawn(fit_rows, int(counted[:, 2].sum())))
    fitted = fitted.select("doc_id", "cues", "votes", "reviewed").orderBy("doc_id").collect()
    votes = vote_matrix(np.array([r["votes"] for r in fitted], np.int64), np.array([r["reviewed"] for r in fitted], np.int64))
    weights = fit_linear([r["cues"] for r in fitted], model.posterior(votes), len(reader.cues))
    return found.mapInArrow(_scored(context.broadcast(weights)), "doc_id bigint, held_out boolean, score double")


def _scored(weights):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.value
        for batch in batches:
            total = np.array([known[-1] + known[c.values.to_numpy()].sum() for c in batch.column("cues")])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(1 / (1 + np.exp(-total)), pa.float64())], ["doc_id", "held_out", "score"])

    return score
