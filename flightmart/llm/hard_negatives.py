"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products. An anchor only needs the best few rows, so it asks
for all rows that reach a threshold. By the Cauchy-Schwarz inequality, what the
dimensions from some place on can add to a score is at most the product of both
vectors' norms over them. Where that alone stays below the threshold, the
index leaves those dimensions out; scores are added up over the dimensions
before them, and rows that can't reach the threshold any more are dropped on the
way. Thresholds start where a few of the rows suggest and are lowered until
enough rows are found, so results are exact.

Anchors go in blocks of bounded size against all rows. Each task returns only
the best rows that it has met for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tables import stored, write_part
from flightmart.llm.vectors import matrix, whole_numbers
from flightmart.storage import new_run_dir

BLOCK_ANCHORS = 4096
STEP = 16
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _rest_norms(x: np.ndarray) -> np.ndarray:
    """Norms over the dimensions from each on, 0 after the last; a little too large, to cover rounding."""
    squares = np.cumsum(np.square(x, dtype=float)[:, ::-1], axis=1)[:, ::-1]
    return np.pad(np.sqrt(squares) * (1 + 1e-9), ((0, 0), (0, 1)))


class Index:
    """Answers which rows of a block reach a score."""

    def __init__(self, x: np.ndarray):
        norms = _rest_norms(x)
        self.order = np.argsort(-norms[:, 0], kind="stable")
        self.x, self.rest = x[self.order], norms[self.order]
        self.real = self.x.astype(float)
        self.most = self.rest.max(axis=0, initial=0)

    def reaching(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and exact scores of the rows whose score with ``query`` is at least ``least``."""
        rest, q = _rest_norms(query[None])[0], query.astype(float)
        rows = slice(0, int(np.searchsorted(-self.rest[:, 0] * rest[0], -least, side="right")))
        covered = np.flatnonzero(self.most * rest < least)
        indexed = int(covered[0]) if len(covered) else len(q)
        scores = np.zeros(rows.stop)
        slack = 1e-9 * self.most[0] * rest[0]
        for start in range(0, indexed, STEP):
            end = min(start + STEP, indexed)
            scores = scores + self.real[rows, start:end] @ q[start:end]
            may = scores + self.rest[rows, end] * rest[end] + slack >= least
            if end == indexed or may.mean() < 0.5:
                rows = np.flatnonzero(may) if isinstance(rows, slice) else rows[may]
                scores = scores[may]
        if isinstance(rows, slice):
            rows = np.arange(rows.stop)
        exact = self.x[rows] @ query
        found = exact >= least
        return self.order[rows[found]], exact[found]

    def suggested(self, query: np.ndarray, wanted: int, below: int | None = None) -> int | None:
        """A score that about twice ``wanted`` rows should reach, judged by a few hundred rows."""
        apart = max(1, len(self.x) // 256)
        some = self.x[::apart] @ query
        some = np.sort(some if below is None else some[some <= below])[::-1]
        place = math.ceil(2 * wanted / apart) - 1
        return int(some[place]) if place < len(some) else None


@dataclass
class Best:
    """The best rows found so far: highest score first, then smallest id."""

    size: int
    scores: np.ndarray
    ids: np.ndarray
    keys: np.ndarray

    @classmethod
    def none(cls, size: int) -> Best:
        return cls(size, *(np.zeros(0, np.int64) for _ in range(3)))

    def add(self, scores: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> None:
        scores, ids, keys = (np.concatenate(pair) for pair in ((self.scores, scores), (self.ids, ids), (self.keys, keys)))
        first = np.lexsort((keys, ids, -scores))[: self.size]
        self.scores, self.ids, self.keys = scores[first], ids[first], keys[first]

    def least(self, otherwise: int) -> int:
        """The score that a further row must have to count."""
        return int(self.scores[-1]) if len(self.scores) == self.size else otherwise


def _lowered(index: Index, query: np.ndarray, start: int | None, floor: int, enough) -> tuple[np.ndarray, np.ndarray]:
    """Rows that reach a threshold, which falls from ``start`` until ``enough`` are found or to ``floor``."""
    least = floor if start is None else max(start, floor)
    step = max(1, abs(least) // 8)
    while True:
        places, scores = index.reaching(query, least)
        if least <= floor or enough(places, scores, least):
            return places, scores
        least, step = max(floor, least - step), 4 * step


@dataclass
class Anchors:
    """A block of anchors: row keys, ids, labels and vectors."""

    keys: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    def positives(self, blocks: Iterator[tuple], wanted: int) -> Iterator[tuple]:
        """(anchor key, score, id, key) of each anchor's best other rows of its label among ``blocks``."""
        best = [Best.none(wanted) for _ in self.keys]
        for keys, ids, labels, x in blocks:
            for label in np.intersect1d(labels, self.labels):
                own = np.flatnonzero(labels == label)
                index = Index(x[own])
                for a in np.flatnonzero(self.labels == label):
                    q = self.x[a]
                    lowest = -int(index.most[0] * _rest_norms(q[None])[0, 0]) - 1
                    places, scores = _lowered(index, q, index.suggested(q, wanted + 1), best[a].least(lowest),
                                              lambda places, *_: len(places) > wanted)
                    other = keys[own[places]] != self.keys[a]
                    found = own[places[other]]
                    best[a].add(scores[other], ids[found], keys[found])
        for key, b in zip(self.keys.tolist(), best, strict=True):
            yield from zip([key] * len(b.ids), b.scores.tolist(), b.ids.tolist(), b.keys.tolist())

    def negatives(self, blocks: Iterator[tuple], windows: list[list[tuple[int, int]]], wanted: int) -> Iterator[tuple]:
        """(anchor key, window, score, id, key) of the best rows of other labels in each window (lowest, highest score)."""
        best = [[Best.none(wanted) for _ in own] for own in windows]
        for keys, ids, labels, x in blocks:
            index = Index(x)
            for a, own in enumerate(windows):
                open_ = [(low, high, b) for (low, high), b in zip(own, best[a], strict=True) if low <= high]
                if not open_:
                    continue
                needed = [b.least(low) for low, _, b in open_]
                other = labels != self.labels[a]

                def enough(places: np.ndarray, scores: np.ndarray, least: int) -> bool:
                    scores = scores[other[places]]
                    return all(least <= need or np.count_nonzero(scores <= high) >= wanted
                               for need, (_, high, _) in zip(needed, open_, strict=True))

                start = index.suggested(self.x[a], wanted, min(high for _, high, _ in open_))
                places, scores = _lowered(index, self.x[a], start, min(needed), enough)
                places, scores = places[other[places]], scores[other[places]]
                for low, high, b in open_:
                    fits = (scores >= low) & (scores <= high)
                    found = places[fits]
                    b.add(scores[fits], ids[found], keys[found])
        for key, own in zip(self.keys.tolist(), best, strict=True):
            for number, b in enumerate(own):
                yield from zip([key] * len(b.ids), [number] * len(b.ids), b.scores.tolist(), b.ids.tolist(), b.keys.tolist())


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        yield (*(batch[c].to_numpy() for c in ("key", "vec_id", "label")), matrix(batch["x"], width))


def _table(rows: Iterator[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30,
         highest: int = 90, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score lower by a margin.

    ``vectors`` has vec_id, embedding and label; others are ignored. Rows with
    a null in any of them, or a null or non-finite component, take no part.
    Components become ``floor(256 x)``, and a shorter vector ends in zeros. An
    anchor's ``positives`` are the other rows of its label with the highest
    scores; its negatives score from ``lowest`` to ``highest`` percent of the
    positive's score. Ties go by vec_id. Rows that repeat an id are rows of
    their own, so a copy of an anchor is an anchor and a positive too.
    Scores must fit 64 bits.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.
    """
    spark = vectors.sparkSession
    rows = stored(
        vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), whole_numbers(F.col("embedding")).alias("x"),
                       F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where("vec_id is not null and label is not null and x is not null")
        .withColumn("key", F.monotonically_increasing_id()), "scored-vectors")
    n_anchors, width = rows.agg(F.count_if("is_anchor"), F.max(F.size("x"))).first()
    blocks = math.ceil(n_anchors / block_anchors)
    anchors = stored(
        rows.where("is_anchor").repartition(max(1, blocks)).withColumn("block", F.spark_partition_id()), "anchors")
    path = new_run_dir(spark, "hard-negatives") + "/rows"
    items = rows.select("key", "vec_id", "label", "x")
    for number in range(blocks):
        one = anchors.where(F.col("block") == number).select("key", "vec_id", "label", "x").toArrow()
        block = Anchors(*(one[c].to_numpy() for c in ("key", "vec_id", "label")),
                        matrix(one["x"].combine_chunks(), width))
        write_part(_mined(items, block, width, positives, negatives, lowest, highest), path)
    return spark.read.schema(RESULT).parquet(path) if blocks else spark.createDataFrame([], RESULT)


def _mined(items: DataFrame, block: Anchors, width: int, positives: int, negatives: int, lowest: int,
           highest: int) -> DataFrame:
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _table(block.positives(_blocks(batches, width), positives), ["anchor", "score", "id", "key"])

    best = lambda group: Window.partitionBy(*group).orderBy(F.desc("score"), "id", "key")
    chosen = (
        items.mapInArrow(alike, "anchor bigint, score bigint, id bigint, key bigint")
        .withColumn("rank", F.row_number().over(best(["anchor"]))).where(F.col("rank") <= positives)
        .orderBy("anchor", "rank").collect()  # a few rows for each anchor of the block
    )
    of_anchor: dict[int, list] = {key: [] for key in block.keys.tolist()}
    for row in chosen:
        of_anchor[row["anchor"]].append(row)
    windows = [[(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in own] for own in of_anchor.values()]

    def unlike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _table(block.negatives(_blocks(batches, width), windows, negatives), ["anchor", "window", "score", "id", "key"])

    found = items.mapInArrow(unlike, "anchor bigint, window bigint, score bigint, id bigint, key bigint").withColumn(
        "rank", F.row_number().over(best(["anchor", "window"]))).where(F.col("rank") <= negatives)
    ids = dict(zip(block.keys.tolist(), block.ids.tolist(), strict=True))
    known = items.sparkSession.createDataFrame(
        [(key, number, ids[key], p["id"], p["score"]) for key, own in of_anchor.items() for number, p in enumerate(own)],
        "anchor bigint, window bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    return found.join(known, ["anchor", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
