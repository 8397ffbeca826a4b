"""Document quality by co-training two views.

One classifier sees only the text: its words, pairs of neighbouring words and
runs of three bytes. The other sees only what is known about the page: source,
language and length. Both start from the labelled documents. In each round,
each marks all the unlabelled documents that it is sure of, and the other
learns from them. At last, a small model weighs both views' scores on labelled
documents that neither has learned from, which calibrates them: a view that
says nothing gets no weight.

The views count how often each feature occurs in good and in bad documents.
Counts add up, so every document of the corpus can teach, in tasks that return
one row per feature; no text is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tables import stored, text_of
from flightmart.llm.words import Memo

# Features of each kind are numbered by a hash.
BUCKETS = 1 << 14
KINDS = 3
PART_CHARS = 1 << 20
HASHES = Memo(lambda word: zlib.crc32(word.encode()), limit=30_000)
RESULT = "doc_id bigint, text_hash bigint, content_score double, page_score double, score double, kept boolean"


def content_features(text: str) -> Iterator[np.ndarray]:
    """Numbers of the features of a text; a long one comes in parts.

    Pairs of words are numbered by the difference of their hashes, so a word
    that is repeated looks the same whatever it is.
    """
    for start in range(0, max(1, len(text)), PART_CHARS):
        part = text[start : start + PART_CHARS]
        words = np.array([HASHES[w] for w in part.split()], np.int64)
        data = np.frombuffer(part.encode(), np.uint8).astype(np.int64)
        runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * 2_654_435_761 >> 16
        yield np.concatenate([words % BUCKETS, np.diff(words) % BUCKETS + BUCKETS, runs % BUCKETS + 2 * BUCKETS])


def page_features(source: str | None, lang: str | None, n_chars: int | None) -> Iterator[np.ndarray]:
    """Numbers of a page's source, language and magnitude of length."""
    known = (source or "", lang or "", str(max(0, n_chars or 0).bit_length()))
    yield np.array([zlib.crc32(v.encode()) % BUCKETS + kind * BUCKETS for kind, v in enumerate(known)])


@dataclass
class Logistic:
    """Logistic regression on standardised columns, fitted by Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        w = np.zeros(z.shape[1])
        ridge = np.full(len(w), penalty)
        ridge[-1] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            hessian = (z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge)
            step = np.linalg.solve(hessian, z.T @ (y - p) - ridge * w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]


@dataclass
class View:
    """What each feature says for a document being good, and a model that weighs the kinds of features."""

    odds: np.ndarray
    weigh: Logistic | None = None

    @classmethod
    def learn(cls, counts: np.ndarray) -> View:
        """``counts`` of each feature in bad and in good documents."""
        shares = (counts + 1).reshape(2, KINDS, BUCKETS)
        shares = shares / shares.sum(axis=2, keepdims=True)
        return cls(np.log(shares[1] / shares[0]).ravel())

    def means(self, parts: Iterator[np.ndarray]) -> np.ndarray:
        """The mean of each kind of features of a document."""
        total, count = np.zeros(KINDS), np.zeros(KINDS)
        for found in parts:
            kind = found // BUCKETS
            total += np.bincount(kind, self.odds[found], KINDS)
            count += np.bincount(kind, minlength=KINDS)
        return total / np.maximum(1, count)


def _features(row: dict) -> tuple[Iterator[np.ndarray], Iterator[np.ndarray]]:
    return content_features(row["text"]), page_features(row["source"], row["lang"], row["n_chars"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names, columns = batch.schema.names, batch.columns
        for values in zip(*columns, strict=True):
            yield {name: value.as_py() for name, value in zip(names, values, strict=True)}


def _counted(docs: DataFrame, marks) -> np.ndarray:
    """Feature counts by view and by whether a document is good; ``marks`` says that of a row, for each view, or None."""
    size = KINDS * BUCKETS

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(4 * size, np.int64)
        waiting, n_waiting = [], 0
        for row in _rows(batches):
            for view, (good, parts) in enumerate(zip(marks(row), _features(row), strict=True)):
                for found in parts if good is not None else ():
                    waiting.append(found + (2 * view + int(good)) * size)
                    n_waiting += len(found)
            if n_waiting > PART_CHARS:
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting, n_waiting = [], 0
        flat = total + (np.bincount(np.concatenate(waiting), minlength=len(total)) if waiting else 0)
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["feature", "n"])

    found = docs.mapInArrow(counts, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(4 * size)
    total[found["feature"]] = found["n"]
    return total.reshape(2, 2, size)


def _fitted(counts: np.ndarray, weighing: DataFrame) -> tuple[list[View], np.ndarray, np.ndarray]:
    """Both views; documents that the counts lack weigh the kinds of features. Also what the views say of these, and their labels."""
    views = [View.learn(c) for c in counts]

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            both = np.concatenate([view.means(parts) for view, parts in zip(views, _features(row), strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array([float(row["quality"])]), pa.array([both.tolist()])], ["quality", "means"])

    known = sorted(weighing.mapInArrow(means, "quality double, means array<double>").collect())  # a short row for each
    labels, seen = np.array([r["quality"] for r in known]), np.array([r["means"] for r in known])
    said = []
    for view, own in zip(views, (seen[:, :KINDS], seen[:, KINDS:]), strict=True):
        view.weigh = Logistic.fit(own, labels)
        said.append(view.weigh.logit(own))
    return views, np.column_stack(said), labels


def _logits(views: list[View], row: dict) -> np.ndarray:
    return np.array([view.weigh.logit(view.means(parts)[None])[0] for view, parts in zip(views, _features(row), strict=True)])


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Judge:
    """Both views, the model that weighs what they say, and the least score of a document that is good enough."""

    views: list[View]
    both: Logistic
    least: float

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The scores of either view and of both for each row."""
        said = np.array([_logits(self.views, row) for row in _rows([batch])]).reshape(-1, 2)
        return _chance(said), _chance(self.both.logit(said))


def _judged_columns() -> dict[str, Column]:
    """What a document is judged by."""
    return {"text": text_of(), "source": F.col("source"), "lang": F.col("lang"), "n_chars": F.col("n_chars").cast("long")}


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64(text_of()).alias("text_hash"), *[c.alias(name) for name, c in _judged_columns().items()])


def learn(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, most_weighing: int = 2_000,
          rounds: int = 2, sure: float = 0.99, most_lost: float = 0.001) -> Judge | None:
    """Learn from labelled and unlabelled documents which are good; None if the labels lack good or bad ones.

    ``docs`` has doc_id, text, source, lang and n_chars, ``labels`` has doc_id
    and quality (1 good, 0 bad); other columns are ignored. Of the labelled
    documents, ``most_labelled`` at most are used, chosen by the hash of their
    doc_id; ``most_weighing`` of them at most are not learned from but weigh the
    views and set the limit, which a share of ``most_lost`` of the good ones
    among them may miss. All other documents teach as unlabelled ones. Rows that
    share an id share its label; of several labels for an id, the lowest counts.
    """
    rows = _hashed(docs)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).withColumn("quality", F.col("quality").cast("int"))
    # At most ``most_labelled`` short rows.
    marked = rows.join(F.broadcast(stored(chosen, "quality-labels")), "doc_id", "left").select(*rows.columns, "quality")
    taught = stored(marked.where("quality is not null"), "labelled-documents")
    n_known, n_good = taught.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    if n_good in (0, n_known):
        return None
    # Every fourth good and bad document weighs, and one of either at least.
    number = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id", F.lit(1)), "text_hash"))
    places = stored(taught.select("doc_id", "text_hash", "quality").withColumn("place", number), "labelled-places")
    share = min(0.25, most_weighing / n_known)
    held = places.groupBy("quality").agg(F.count("*").alias("n")).join(places, "quality").where(
        F.col("place") <= F.greatest(F.lit(1), F.col("n") * share)).select("doc_id", "text_hash").distinct()
    held = stored(held, "weighing-places")
    weighing = stored(taught.join(F.broadcast(held), ["doc_id", "text_hash"], "left_semi"), "weighing-documents")
    first = taught.join(F.broadcast(held), ["doc_id", "text_hash"], "left_anti")
    counts = _counted(first, lambda row: (row["quality"], row["quality"]))
    views, said, good = _fitted(counts, weighing)
    limit = np.log(sure / (1 - sure))
    for _ in range(rounds):

        def marks(row: dict, views: list[View] = views) -> tuple[bool | None, bool | None]:
            """What the other view is sure of; where both are and disagree, neither teaches."""
            said = _logits(views, row)
            certain = np.abs(said) >= limit
            if certain.all() and (said[0] > 0) != (said[1] > 0):
                return None, None
            return tuple(bool(said[other] > 0) if certain[other] else None for other in (1, 0))

        views, said, good = _fitted(counts + _counted(marked.where("quality is null").drop("quality"), marks), weighing)
    both = Logistic.fit(said, good)
    least = min(0.5, float(_chance(np.quantile(both.logit(said[good == 1]), most_lost))))
    return Judge(views, both, least)


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Score every document and say whether it is good enough to keep; see :func:`learn` for the arguments.

    Returns a row per row of ``docs``: doc_id, text_hash, content_score,
    page_score, score (all 0 to 1, 1 is good) and kept. Null texts count as
    empty, null source and lang as a value of their own. If the
    labels lack good or bad documents, nothing can be learned: scores are null
    and all documents are kept.
    """
    rows, judge = _hashed(docs), learn(docs, labels, **options)
    if judge is None:
        nothing = F.lit(None).cast("double")
        return rows.select("doc_id", "text_hash", nothing.alias("content_score"), nothing.alias("page_score"),
                           nothing.alias("score"), F.lit(True).alias("kept"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views, score = judge.scores(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *map(pa.array, (*views.T.copy(), score, score >= judge.least))],
                ["doc_id", "text_hash", "content_score", "page_score", "score", "kept"])

    return rows.mapInArrow(scored, RESULT)


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that :func:`score_quality` rejects.

    Each row is judged where it lies, so no text is shuffled, however many documents go.
    """
    judge = learn(docs, labels, **options)
    if judge is None:
        return docs
    columns = _judged_columns()
    names = list(columns)

    def good(*values: pa.Array) -> pa.Array:
        return pa.array(judge.scores(pa.RecordBatch.from_arrays(list(values), names))[1] >= judge.least)

    return docs.where(F.arrow_udf(good, "boolean")(*columns.values()))
