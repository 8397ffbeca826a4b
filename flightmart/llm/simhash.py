"""Near-duplicates by SimHash fingerprints and covering hash tables.

Documents link if their 64-bit fingerprints differ in at most ``radius`` bits.
To find all such pairs without comparing all, each table hides some bits and
groups fingerprints by the rest. The hidden bits come from a linear code: each
bit has a non-zero vector of radius + 1 bits, and table v hides the bits whose
vector is orthogonal to v. Any ``radius`` vectors leave some v orthogonal to
them all, so every pair within the radius meets in some table.

Only distinct fingerprints enter the tables, so a group of copies is one row.
A crowded group is split by a second code over the bits that are still hidden,
with the same guarantee; what then remains hidden bounds the group's size.
Groups return the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.components import connected_components
from flightmart.llm.tables import stored, text_of, without

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
CROWDED = 2048
BITS = 64


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if set in over half of the hashes of its word shingles.

    Words are divided by ASCII white space and A to Z are lowered. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[words - 1 :].tolist())] or
                      [digest(line, SEED)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 8192):
        some = hashes[part : part + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (bigint, the 64 bits) of every row of ``docs``; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits)], ["doc_id", "text_hash", "fingerprint"])

    return docs.select("doc_id", F.xxhash64(text_of()), text_of()).mapInArrow(
        hashed, "doc_id bigint, text_hash bigint, fingerprint bigint")


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them are outside at least one mask."""
    size = 1 << (radius + 1)
    vectors = {bit: 1 + i % (size - 1) for i, bit in enumerate(bits)}
    return [sum(1 << bit for bit, x in vectors.items() if (x & v).bit_count() % 2) for v in range(1, size)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over values that differ in at most ``radius`` bits."""
    links, rest = [], values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= radius
            if near.any():
                links += [(int(one), int(other)) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def near_links(distinct: DataFrame, radius: int = RADIUS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius``; ``distinct`` has each fingerprint once."""
    tables = covering_masks(list(range(BITS)), radius)
    finer = [
        [mask | more for more in covering_masks([b for b in range(BITS) if not mask >> b & 1], radius)] for mask in tables
    ]
    number = lambda masks: F.array(*[F.lit(_signed(m)) for m in masks])
    kept = lambda masks: F.transform(number(masks), lambda m: F.struct(
        m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("key")))
    # Fingerprints are short rows that become many, so their number of parts is set and not left to their size.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = distinct.repartition(parts, "fingerprint").select("fingerprint", F.inline(kept(tables)))
    full = stored(first.groupBy("mask", "key").count().where(F.col("count") > crowded).drop("count"), "crowded")
    second = first.join(full, ["mask", "key"], "left_semi")
    by_mask = F.create_map(*[x for mask, masks in zip(tables, finer) for x in (F.lit(_signed(mask)), number(masks))])
    second = second.select("fingerprint", F.explode(by_mask[F.col("mask")]).alias("mask")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    groups = (
        first.join(full, ["mask", "key"], "left_anti").select("mask", "key", "fingerprint")
        .union(second.select("mask", "key", "fingerprint"))
        .groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for group in batch.column(0) for link in forest(group.values.to_numpy(), radius)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return groups.mapInArrow(linked, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    crowded: int = CROWDED) -> DataFrame:
    """See :func:`_grouped`: doc_id, fingerprint and component_id, a row per row of ``docs``."""
    return _grouped(docs, words, radius, crowded).drop("text_hash")


def _grouped(docs: DataFrame, words: int, radius: int, crowded: int) -> DataFrame:
    """Group documents that are linked, directly or through others, by near fingerprints.

    Returns a row per row of ``docs`` (doc_id, text; others are ignored):
    doc_id, text_hash, fingerprint (16 digits in base 16) and component_id, the smallest
    doc_id of the group. Null and empty texts have fingerprint 0 and link like
    any other. A null doc_id is never a component_id unless its group has no other.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), radius, crowded))
    grouped = stored(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    smallest = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = stored(grouped.join(smallest, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest doc_id.

    Rows are told apart by id and text, so a text stays if another one with the
    same id is a copy. Rows without a doc_id stay if all of their group are such.
    """
    copies = _grouped(docs, words, radius, CROWDED).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return without(docs, copies)
