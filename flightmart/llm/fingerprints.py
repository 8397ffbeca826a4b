"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

The size of such a sketch follows the size of its text, so sketches of very
unequal documents still compare, and sketches of parts merge into the sketch
of the whole. The smallest hash stays in any case: texts of a few words, none
of whose hashes may lie below the threshold, then compare by that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tables import WORD, text_of

SHINGLE_WORDS = 5
FRACTION = 1 / 4
LOWEST = -(1 << 63)


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of all runs of ``words`` words; a shorter text is one run, a text without words has none."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)])
        return (
            F.when(F.size(h) >= words, F.transform(F.sequence(F.lit(0), F.size(h) - words), run))
            .when(F.size(h) > 0, F.array(F.xxhash64(h)))
            .otherwise(F.expr("cast(array() as array<bigint>)"))
        )

    return _let(hashes, runs)


def sketch(text: Column, fraction: float = FRACTION, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text: its sorted hashes below the threshold; none if it has no words."""
    return _let(shingle_hashes(text, words), lambda h: F.array_sort(F.array_distinct(_below(h, fraction))))


def _below(hashes: Column, fraction: float) -> Column:
    top = LOWEST + int(fraction * 2**64)
    return _let(F.greatest(F.lit(top), F.array_min(hashes)), lambda top: F.filter(hashes, lambda x: x <= top))


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts' shingles together."""
    return F.array_sort(_let(F.array_union(a, b), lambda h: _below(h, fraction)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1; equal sketches have 1."""
    both = F.size(F.array_intersect(a, b))
    return F.when(a == b, F.lit(1.0)).otherwise(both / (F.size(a) + F.size(b) - both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; equal sketches have 1."""
    return F.when(a == b, F.lit(1.0)).when(F.size(a) == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(s: Column) -> Column:
    """A sketch as text: its hashes in base 16."""
    return F.lower(F.array_join(F.transform(s, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of (doc_id, tie, ``columns``) with the same columns of the next row as struct ``next``.

    Rows go by descending doc_id, then tie; the first follows the last. Ranges
    of ids are sorted apart from each other. The first row of a range is also
    sent, as a guest, to the range before it, whose last row it follows.
    """
    at = F.coalesce("doc_id", F.lit(LOWEST))
    ids = docs.select(at.alias("at"))
    n_ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / n_ranges for i in range(n_ranges)]
    found = ids.agg(F.max("at"), F.percentile_approx("at", steps, 10 * n_ranges)).first()
    if found[0] is None:
        return docs.withColumn("next", F.struct(*columns)).limit(0)
    bounds = sorted({found[0], *found[1]}, reverse=True)
    first = F.lit(bounds)
    own = F.size(F.filter(first, lambda b: b >= F.col("at")))
    before = F.when(own == 1, F.lit(len(bounds))).otherwise(own - 1)
    places = F.when(
        F.array_contains(first, F.col("at")),
        F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                F.struct(before.alias("range"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    # Ids below the lowest bound belong to the last range.
    order = Window.partitionBy("range").orderBy("guest", F.desc("at"), "tie")
    return (
        docs.withColumn("at", at).select("*", F.inline(places))
        .withColumn("next", F.lead(F.struct(*columns)).over(order))
        .where("not guest").drop("at", "range", "guest")
    )


def edited_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare.

    The edited text has its last third replaced by the start of the next
    document, by descending doc_id. Returns a row per row of ``docs`` (doc_id,
    text; others are ignored): doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, and kept_in_edited, the share
    of the text's shingles that the edited text still has. A null text counts
    as empty; a null doc_id sorts last; rows that repeat a doc_id go by the
    hash of their text.
    """
    rows = docs.select("doc_id", text_of().alias("text")).withColumn("tie", F.xxhash64("text"))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.text", F.lit(1), cut))
    # Sketches are made after the rows have met: a text makes both its own and its neighbour's, but none is sent along.
    pairs = with_next(rows, ["text"]).select(
        "doc_id", F.length("text").alias("n_chars"), sketch(F.col("text")).alias("own"),
        sketch(F.col("next.text")).alias("following"), edited.alias("edited"))
    pairs = pairs.select("*", sketch(F.col("edited")).alias("changed"))
    return pairs.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        containment(F.col("own"), F.col("changed")).alias("kept_in_edited"),
    )
