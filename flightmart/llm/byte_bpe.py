"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern. Each distinct piece is encoded
once per worker: starting from its single bytes, the adjacent pair with the
lowest rank is merged, leftmost first, until no pair has a rank. Decoding
joins the bytes of the ids.

The caller reads the ranks once and they are broadcast, their number being that
of the vocabulary; tasks open no files.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flightmart.llm.tables import text_of
from flightmart.llm.words import Memo

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of lines with a piece in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece. Takes n log n steps, so that very long pieces are no trouble.

    Parts are linked by their start: ``end[s]`` is where the part at ``s``
    stops, which is where the next one starts.
    """
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    queue = [(rank, s, s + 2) for s in range(n - 1) if (rank := ranks.get(piece[s : s + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, s, stop = heapq.heappop(queue)
        middle = end[s]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has been merged since
        end[s], end[middle] = stop, 0
        before[stop] = s
        if stop < n and (rank := ranks.get(piece[s : end[stop]])) is not None:
            heapq.heappush(queue, (rank, s, end[stop]))
        if s and (rank := ranks.get(piece[before[s] : stop])) is not None:
            heapq.heappush(queue, (rank, before[s], stop))
    ids, s = [], 0
    while s < n:
        ids.append(ranks[piece[s : end[s]]])
        s = end[s]
    return ids


# Pieces that a worker remembers. More would save some work, but several workers share an executor's memory.
PIECES_KEPT = 200_000


class Codec:
    """Encodes and decodes with given ranks. Pickles as its ranks, so a broadcast codec starts with an empty memo."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        # Ids are remembered as the bytes of their array, which take less room and are quickly joined.
        self.memo = Memo(lambda word: array("i", merge(word.encode(), ranks)).tobytes(), limit=PIECES_KEPT)

    def __reduce__(self):
        return Codec, (self.ranks,)

    def encode(self, text: str) -> array:
        return array("i", b"".join(map(self.memo.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def _by_parts(batches: Iterator[pa.RecordBatch], work: Callable, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """``work`` done on ``rows`` rows at a time.

    A batch of long texts takes tens of MB, so it is let go, and its memory
    given back, before the next one is read.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield work(batch.slice(start, rows))
        del batch
        pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of the whole texts: doc_id and ids, a row per row of ``docs`` (doc_id, text; others are ignored).

    Null and empty texts have no ids. Every text has ids, since every single
    byte has a rank.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(ranks))

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = array("i"), [0]
        for text in batch.column(1):
            ids.extend(codec.value.encode(text.as_py()))
            ends.append(len(ids))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select("doc_id", text_of()).mapInArrow(
        lambda batches: _by_parts(batches, encoded), "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes of the ids as binary column ``bytes``; null ids are none."""
    codec = encoded.sparkSession.sparkContext.broadcast(Codec(ranks))

    def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [codec.value.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _by_parts(batches, decoded), "doc_id bigint, ids array<int>, bytes binary")
