"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
ID_BYTES = 4


class ChunkCache:
    """Token ids (little-endian uint32 bytes) of white-space-led chunks of text.

    A byte-level BPE never joins text across the start of a white-space run, so
    a text's ids are the ids of its chunks put together, and a chunk that is
    still known from earlier texts is not encoded again.  Characters
    \\x1c to \\x1f count as white space here but not for the tokenizer, so texts
    holding them are encoded whole.
    """

    #: Chunks after which those not used since the last time are forgotten.
    LIMIT = 500_000
    CHUNK = re.compile(r"\s*\S+|\s+")
    SEPARATORS = re.compile("[\x1c-\x1f]")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, at in vocabulary.items():  # written with one character for each byte
            self.token_bytes[at] = len(token)
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks: those of white space and a word as running text, which costs least.

        Every token stands for a fixed number of bytes, which tells where in the
        ids one chunk ends and the next begins.
        """
        words = [c for c in chunks if c[0].isspace() and not c[-1].isspace()]
        rest = [c for c in chunks if not (c[0].isspace() and not c[-1].isspace())]
        runs = ["".join(words[at : at + 200]) for at in range(0, len(words), 200)]
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        if runs:
            ids = np.concatenate([np.array(got.ids, "<u4") for got in encode(runs)])
            cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(c.encode()) for c in words]), side="right")
            data, start = ids.tobytes(), 0
            for chunk, cut in zip(words, (cuts * ID_BYTES).tolist()):
                self.ids[chunk] = data[start:cut]
                start = cut
        for chunk, got in zip(rest, encode(rest)):
            self.ids[chunk] = np.array(got.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text, in order."""
        split = [[t] if self.SEPARATORS.search(t) else self.CHUNK.findall(t) for t in texts]
        if len(self.ids) > self.LIMIT:
            self.older, self.ids = self.ids, {}
        new = set().union(*split).difference(self.ids)
        if new:
            self.ids.update((c, self.older[c]) for c in new & self.older.keys())
            self.learn(list(new.difference(self.ids)))
        for chunks in split:
            yield b"".join(map(self.ids.__getitem__, chunks))


@lru_cache(maxsize=1)
def worker_cache(tokenizer_file: str) -> ChunkCache:
    """One cache for each worker process, so that the chunks of earlier tasks stay known."""
    return ChunkCache(tokenizer_file)


def first_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(bin, offset) of every item: largest first, each into the first bin with room.

    A tournament tree holds the room left in the bins; every inner node knows
    the most room below it, so the first fitting bin is found, and its room
    updated, in a logarithmic number of steps.
    """
    leaves = 1
    while leaves < len(sizes):
        leaves *= 2
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def _packer(tokenizer_file: str, length: int, end_id: int, group_size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(tokenizer_file)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 40
        whole: list[tuple] = []
        tails: list[tuple] = []

        def flush(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

        def packed(group):
            nonlocal sequence
            bins, offsets = first_fit_decreasing([tail[2] for tail in group], length)
            for at in range(0, len(group), 2000):
                yield flush([(*g, sequence + b, o) for g, b, o in zip(group[at : at + 2000], bins[at:], offsets[at:])])
            sequence += max(bins) + 1

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), cache.encode(texts)):
                    ids += end
                    n = len(ids) // ID_BYTES
                    full = n - n % length
                    for start in range(0, full, length):
                        piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                        whole.append((doc_id, start, length, piece, n, sequence, 0))
                        sequence += 1
                    if full < n:
                        tails.append((doc_id, full, n - full, ids[full * ID_BYTES :], n))
                    if len(whole) >= 2000:
                        yield flush(whole)
                        whole = []
                if len(tails) >= group_size:
                    yield from packed(tails)
                    tails = []
        if whole:
            yield flush(whole)
        if tails:
            yield from packed(tails)

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = 1024,
    end_id: int = 0,
    group_size: int = 16_384,
    seed: int = 17,
) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a sequence.

    A document is the ids of its text followed by ``end_id``.  Documents longer
    than a sequence fill whole sequences of their own; what is left of each
    document is packed first-fit-decreasing with the others of its group.
    Groups are drawn at random: rows are dealt to partitions by a seeded random
    number, ordered by it, and every ``group_size`` remainders in a row form a
    group.  Memory is bounded by the group, not by the partition, and a task
    that runs again packs the same groups.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A null
    or empty text is a document of ``end_id`` alone; repeated rows are packed
    as separate documents; an empty table gives no rows.  Sequence ids are
    unique but not consecutive; offsets within a sequence are gapless from 0.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.rand(seed).alias("_order"))
    dealt = rows.repartition("_order").sortWithinPartitions("_order")
    return dealt.select("doc_id", "text").mapInArrow(_packer(tokenizer_file, length, end_id, group_size), PIECES_SCHEMA)
