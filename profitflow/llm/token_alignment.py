"""How the tokens of two tokenizers overlap in a corpus, counted through sorted, compressed runs."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links (occurrences of a pair of tokens) that a task gathers before it writes a run.
RUN_LINKS = 2_000_000
#: Runs merged by one task.
FAN_IN = 64
#: Every run is cut by the low bits of the second tokenizer's ids.
RADIX = 16
#: A pair is its second id and then its first, so that sorted pairs are in the order of the second tokenizer.
ID_BITS = 20
DOC_BITS = 63 - 2 * ID_BITS

#: A task's output: a row for each document, and one for each part of a run.
_DOC = {"doc": "bigint", "doc_id": "bigint", "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string"}
_RUN = {"run": "bigint", "base": "bigint", "radix": "int", "pairs": "binary", "counts": "binary", "spread": "binary", "docs": "binary", "times": "binary"}
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _packed(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several slices, one after the other."""
    first = np.cumsum(lengths) - lengths
    return np.repeat(starts - first, lengths) + np.arange(lengths.sum())


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every entry of a byte-level vocabulary, which writes each byte as one printable character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for entry, at in vocabulary.items():
        tokens[at] = bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode()
    return tokens


def piece_tokens(model) -> list[bytes]:
    """The bytes of every piece of a sentence-piece model: U+2581 is a space, <0xHH> one byte."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class PairedEncoder:
    """Both tokenizers' ids, groups and links of the words of texts.

    Neither tokenizer joins text across a single space between two characters
    that are not white space, so a text's tokens are those of its words, each
    led by a space, and every distinct word is encoded once.  New words are
    encoded as running text, whose tokens are cut apart by their bytes.
    """

    LIMIT = 600_000
    BETWEEN = re.compile(r"(?<=\S) (?=\S)")
    OTHER_SPACE = re.compile(r"[^\S ]")

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.bytes_a, self.bytes_b = byte_level_tokens(self.first.get_vocab()), piece_tokens(self.second)
        if any(b" " in p.lstrip(b" ") for p in self.bytes_b) or max(len(self.bytes_a), len(self.bytes_b)) > 1 << ID_BITS:
            raise ValueError("the piece model joins text across words, or a vocabulary is too large")
        self.size_a, self.size_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Every id as it is written inside a group, and at the end of a group's side.
        self.written = [f"{i}{mark}" for tokens, end in ((self.bytes_a, "|"), (self.bytes_b, ";")) for mark in (",", end) for i in range(len(tokens))]
        self.at: dict[str, int] = {}
        self.uses = np.zeros(0, np.int64)  # since words were last forgotten
        self.sizes = np.zeros((0, 5), np.int64)  # tokens of both kinds, groups, links; whether the bytes agree
        self.pairs = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)  # in ``pairs``
        self.groups: list[str] = []

    def forget(self) -> None:
        """Keep only words that were used more than once since the last time."""
        kept = np.flatnonzero(self.uses > 1)
        words = list(self.at)
        self.at = {words[i]: at for at, i in enumerate(kept.tolist())}
        self.pairs = self.links(kept)
        self.groups = [self.groups[i] for i in kept.tolist()]
        self.sizes, self.uses = self.sizes[kept], np.zeros(len(kept), np.int64)
        self.starts = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]

    def _align(self, text: bytes, ids_a: list[int], ids_b: list[int], ends: np.ndarray) -> tuple | None:
        """Sizes, pairs and written groups of the words of one text, which end at the bytes ``ends``; None if bytes differ."""
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != text or b"".join(map(self.bytes_b.__getitem__, ids_b)) != text:
            return None
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        end_a, end_b = np.zeros(len(text) + 1, bool), np.zeros(len(text) + 1, bool)
        last_a, last_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        end_a[last_a] = end_b[last_b] = True
        n_a, n_b, groups, links = (np.cumsum(e) for e in (end_a, end_b, end_a & end_b, end_a | end_b))
        # Between two neighbouring token ends lies one token of each kind: their overlap, which is one link.
        cut = np.flatnonzero(end_a | end_b)
        pairs = b[n_b[cut] - end_b[cut]] << ID_BITS | a[n_a[cut] - end_a[cut]]
        # In writing, a group's first tokens come before its second ones.
        both = np.append(0, np.flatnonzero(end_a & end_b))
        closes_a, closes_b = end_b[last_a], end_a[last_b]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + n_b[both[groups[last_a] - closes_a]]] = a + len(self.bytes_a) * closes_a
        codes[np.arange(len(b)) + n_a[both[groups[last_b] - closes_b + 1]]] = 2 * len(self.bytes_a) + b + len(self.bytes_b) * closes_b
        sizes = np.stack([*(np.diff(n[ends], prepend=0) for n in (n_a, n_b, groups, links)), np.ones(len(ends), np.int64)], axis=1)
        written, cuts = list(map(self.written.__getitem__, codes.tolist())), (n_a + n_b)[ends].tolist()
        return sizes, pairs, ["".join(written[i:j]) for i, j in zip([0, *cuts], cuts)]

    def learn(self, words: list[str], apart: list[str]) -> None:
        """Encode and align new words; those of ``apart`` begin or end with white space and are encoded alone."""
        runs, found = [words[i : i + 1000] for i in range(0, len(words), 1000)] + [[w] for w in apart], []
        while runs:
            texts, again = [" ".join(run) for run in runs], []
            ids_a = self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
            ids_b = self.second.encode(texts, num_threads=1)
            for run, text, a, b in zip(runs, texts, ids_a, ids_b):
                ends = np.cumsum(list(map(len, map(str.encode, run)))) + np.arange(1, len(run) + 1)
                aligned = self._align((" " + text).encode(), a.ids, b, ends)
                if aligned is None and len(run) > 1:
                    again += [run[: len(run) // 2], run[len(run) // 2 :]]
                else:
                    found.append((run, *(aligned or (np.zeros((1, 5), np.int64), np.zeros(0, np.int64), [""]))))
            runs = again
        for run, _, _, groups in found:
            self.at.update(zip(run, range(len(self.at), len(self.at) + len(run))))
            self.groups += groups
        self.sizes = np.concatenate([self.sizes, *(f[1] for f in found)])
        self.pairs = np.concatenate([self.pairs, *(f[2] for f in found)])
        self.starts = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]

    def split(self, text: str) -> list[str]:
        """The words of a text; white space other than single spaces between words stays with them."""
        spaces = (m.start() for m in self.OTHER_SPACE.finditer(text))
        if text[:1] == " " or text[-1:] == " " or "  " in text or any(" " in text[max(0, i - 1) : i + 2] for i in spaces):
            return self.BETWEEN.split(text)
        return text.split(" ") if text else []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of every text's words; none for texts without tokens."""
        split = [self.split(t) for t in texts]
        if len(self.at) > self.LIMIT:
            self.forget()
        new = set().union(*split).difference(self.at)
        if new:
            apart = {w for words in split if words for w in (words[0], words[-1]) if w != w.strip()} & new
            self.learn(list(new - apart), list(apart))
        found = [np.fromiter(map(self.at.__getitem__, words), np.int64, len(words)) for words in split]
        self.uses = np.bincount(np.concatenate(found), minlength=len(self.at)) + np.pad(self.uses, (0, len(self.at) - len(self.uses)))
        return [at if self.sizes[at, 4].all() else at[:0] for at in found]

    def links(self, words: np.ndarray) -> np.ndarray:
        """The pairs of all links of a text's words."""
        return self.pairs[_slices(self.starts[words], self.sizes[words, 3])]

    def summary(self, words: np.ndarray) -> tuple:
        """(tokens of the first kind, of the second, groups, links, digest of the groups) of a text."""
        if not len(words):
            return 0, 0, 0, 0, ""
        groups = "".join(map(self.groups.__getitem__, words.tolist()))
        return *self.sizes[words, :4].sum(axis=0).tolist(), hashlib.sha256(groups[:-1].encode()).hexdigest()


@lru_cache(maxsize=1)
def worker_encoder(byte_file: str, piece_file: str) -> PairedEncoder:
    """One encoder for each worker process, so that the words of earlier tasks stay known."""
    return PairedEncoder(byte_file, piece_file)


def sorted_run(pairs: np.ndarray, docs: np.ndarray) -> Iterator[tuple]:
    """(radix, pairs, counts, spread, docs, times) of every part of a run of pair-document records.

    ``pairs`` are distinct and ascending, ``counts`` their links in the run;
    each has ``spread`` documents, listed with how often they hold it.
    """
    records, times = np.unique(pairs << DOC_BITS | docs, return_counts=True)
    of, radix = records >> DOC_BITS, (records >> (DOC_BITS + ID_BITS)) % RADIX
    for part in np.unique(radix).tolist():
        mine = radix == part
        keys, first, spread = np.unique(of[mine], return_index=True, return_counts=True)
        yield (
            part, _packed(np.diff(keys, prepend=0)), _packed(np.add.reduceat(times[mine], first)), _packed(spread.astype(np.int32)),
            _packed((records[mine] & ((1 << DOC_BITS) - 1)).astype(np.int32)), _packed(times[mine].astype(np.int32)),
        )


def _rows(found: list[tuple], kind: dict[str, str]) -> pa.RecordBatch:
    """A batch of document or run rows; the columns of the other kind are null."""
    given = dict(zip(kind, zip(*found)))
    columns = [pa.array(given.get(name, [None] * len(found)), _ARROW[t]) for name, t in {**_DOC, **_RUN}.items()]
    return pa.RecordBatch.from_arrays(columns, [*_DOC, *_RUN])


def _aligner(byte_file: str, piece_file: str, run_links: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(byte_file, piece_file)
        doc = base = run = TaskContext.get().partitionId() << 40
        pairs: list[np.ndarray] = []
        docs: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, known = batch.slice(at, 256), []
                for doc_id, words in zip(part.column(0).to_pylist(), encoder.encode([t or "" for t in part.column(1).to_pylist()])):
                    known.append((doc, doc_id, *encoder.summary(words)))
                    for some in np.array_split(words, 1 + len(words) // 500_000):  # a long text may fill several runs
                        pairs.append(encoder.links(some))
                        docs.append(np.full(len(pairs[-1]), doc - base))
                        waiting += len(pairs[-1])
                        if waiting >= run_links:
                            yield _rows([(run, base, *p) for p in sorted_run(np.concatenate(pairs), np.concatenate(docs))], _RUN)
                            pairs, docs, waiting, base, run = [], [], 0, doc, run + 1
                    doc += 1
                yield _rows(known, _DOC)
        if waiting:
            yield _rows([(run, base, *p) for p in sorted_run(np.concatenate(pairs), np.concatenate(docs))], _RUN)

    return align


def _by_second(pairs: bytes, counts: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(second id, pairs, counts) of a sorted run."""
    keys, n = np.cumsum(_unpacked(pairs)), _unpacked(counts)
    ids, first = np.unique(keys >> ID_BITS, return_index=True)
    for at, start, end in zip(ids.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)]):
        yield at, keys[start:end], n[start:end]


def merge_runs(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(pairs, counts, whether each count is the highest of its second id), one second id at a time.

    A heap merges the sorted runs.  All pairs of a second id come together, so
    their highest count is known as soon as they are added up.
    """
    merged = heapq.merge(*[_by_second(*run) for run in runs], key=itemgetter(0))
    for _, parts in groupby(merged, itemgetter(0)):
        _, keys, n = zip(*parts)
        pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, at, np.concatenate(n))
        yield pairs, counts, counts == counts.max()


_TOTALS = "radix int, part int, pairs binary, counts binary, best binary"


def _merged(table: pa.Table) -> pa.Table:
    runs = zip(table.column("pairs").to_pylist(), table.column("counts").to_pylist())
    pairs, counts, best = map(np.concatenate, zip(*merge_runs(list(runs))))
    columns = [table.column("radix")[:1], table.column("part")[:1]]
    packed = [[_packed(np.diff(pairs, prepend=0))], [_packed(counts)], [_packed(best)]]
    return pa.table([*columns, *[pa.array(p, pa.binary()) for p in packed]], names=["radix", "part", "pairs", "counts", "best"])


def _contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What every document's records add to it, given the corpus-wide counts of one radix."""
    found = []
    if runs.num_rows:
        pairs, counts = np.cumsum(_unpacked(totals.column("pairs")[0].as_py())), _unpacked(totals.column("counts")[0].as_py())
        best = _unpacked(totals.column("best")[0].as_py(), np.bool_)
        for run in range(runs.num_rows):
            row = {name: runs.column(name)[run].as_py() for name in ("base", "pairs", "spread", "docs", "times")}
            at = np.repeat(np.searchsorted(pairs, np.cumsum(_unpacked(row["pairs"]))), _unpacked(row["spread"], np.int32))
            docs, times = _unpacked(row["docs"], np.int32), _unpacked(row["times"], np.int32).astype(np.int64)
            added = np.zeros((2, docs.max() + 1), np.int64)
            np.add.at(added[0], docs, times * best[at])
            np.add.at(added[1], docs, times * counts[at])
            held = np.flatnonzero(added[1])
            found.append((held + row["base"], added[0, held], added[1, held]))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c) for c in columns], names=["doc", "n_best", "count_sum"])


def align_tokens(
    docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, run_links: int = RUN_LINKS, fan_in: int = FAN_IN
) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    A text led by a space is encoded by a byte-level tokenizer (a) and a
    sentence-piece model (b).  Two tokens are linked where their bytes overlap;
    groups are the shortest stretches that begin and end with a token of each.
    A pair of ids counts as often as it is linked in the whole corpus:
    ``count_sum`` adds this count over a text's links, ``n_best`` tells how
    many of them hold the most frequent partner of their second id, ties
    included.  ``groups_sha256`` is the digest of the groups, written as
    ``a,a|b;a|b,b``.

    Each task writes its pair-document records as sorted, compressed runs, cut
    by the low bits of the second id.  Runs are merged ``fan_in`` at a time,
    without their documents, until one list of counts is left for each part;
    its size depends on the two vocabularies, not on the input.  The lists then
    go back to the runs, again ``fan_in`` to a task, and what each record adds
    is summed by document.  A pair that every text holds is thus never gathered
    in one task.

    Null and empty texts have no tokens, and neither have those that a
    tokenizer does not give back unchanged: zeros and an empty digest.
    Repeated rows each get a row and count each; an empty table gives no rows.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_file or os.path.join(folder, "byte_bpe_50k.json"), piece_file or os.path.join(folder, "piece_bpe_32k.model")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = ", ".join(f"{name} {kind}" for name, kind in {**_DOC, **_RUN}.items())
    written = texts.mapInArrow(_aligner(*files, run_links), schema).checkpoint()

    runs = written.where("run is not null").select(*_RUN)
    parts = -(-runs.agg(F.count_distinct("run")).first()[0] // fan_in)
    runs = runs.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(max(1, parts))).cast("int"))
    totals, left = runs, parts
    while True:
        totals = totals.select("radix", "part", "pairs", "counts").groupBy("radix", "part").applyInArrow(_merged, _TOTALS)
        if left <= 1:
            break
        left = -(-left // fan_in)
        totals = totals.withColumn("part", (F.col("part") % left).cast("int"))
    everywhere = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(0, parts - 1)))))
    added = runs.groupBy("radix", "part").cogroup(everywhere.groupBy("radix", "part")).applyInArrow(_contributions, "doc bigint, n_best bigint, count_sum bigint")
    added = added.groupBy("doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return written.where("doc is not null").select(*_DOC).join(added, "doc", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )
