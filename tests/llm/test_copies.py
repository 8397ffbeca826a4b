"""Exact copies and near-duplicates against brute force."""

import hashlib
import re
from collections import Counter

import xxhash

from flightmart.llm import exact_dedup, simhash
from tests.llm.conftest import TEXTS


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copy_groups_match_brute_force_for_any_block_size(docs):
    groups = {}
    for doc_id, text, _ in TEXTS:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is not None, doc_id or 0, doc_id))
    expected = Counter(
        (doc_id, min(groups[bare(text)])[3], len(groups[bare(text)]), hashlib.sha256(bare(text).encode()).hexdigest())
        for doc_id, text, _ in TEXTS)
    for block_chars in (7, 8192):
        found = exact_dedup.copy_groups(docs, block_chars).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_dropping_copies_keeps_one_of_each_text_and_all_columns(docs, no_docs):
    left = exact_dedup.drop_copies(docs.where("doc_id is not null"))
    assert left.columns == docs.columns
    assert len({bare(r.text) for r in left.collect()}) == left.dropDuplicates(["doc_id"]).count()
    assert exact_dedup.drop_copies(no_docs).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, no_docs):
    prints = [plain_fingerprint(text) for _, text, _ in TEXTS]
    reached = list(range(len(TEXTS)))
    for _ in TEXTS:
        reached = [min(reached[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    smallest = {}
    for (doc_id, _, _), group in zip(TEXTS, reached, strict=True):
        if doc_id is not None:
            smallest[group] = min(doc_id, smallest.get(group, doc_id))
    expected = Counter(
        (doc_id, f"{value:016x}", smallest.get(group))
        for (doc_id, _, _), value, group in zip(TEXTS, prints, reached, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.near_duplicates(no_docs).count() == 0


def test_chains_and_crowded_groups_lose_no_link(spark):
    # A chain of steps of three bits, and a crowd within one bit of a centre.
    chain = [0]
    for i in range(20):
        chain.append(chain[-1] | 0b111 << (3 * i))
    crowd = [0xF0F0F0F0F0F0F0F ^ (1 << i) for i in range(60)]
    values = spark.createDataFrame([(v,) for v in chain + crowd], "fingerprint bigint")
    for crowded in (3, 2048):
        links = [tuple(r) for r in simhash.near_links(values, 3, crowded).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        group = {v: v for v in chain + crowd}
        for _ in range(len(group)):
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert len({group[v] for v in chain}) == 1 and len({group[v] for v in crowd}) == 1


def test_every_pair_within_the_radius_escapes_some_mask():
    import itertools
    masks = simhash.covering_masks(list(range(64)), 3)
    assert all(any(not mask & bits for mask in masks)
               for bits in (1 << a | 1 << b | 1 << c for a, b, c in itertools.combinations(range(64), 3)))


def test_an_id_that_repeats_with_another_text_loses_none(spark):
    """Texts that are copies go, texts found nowhere else stay, though they share an id."""
    words = "one two three four five six seven eight nine ten".split()
    copied, alone = " ".join(words), " ".join(reversed(words))
    rows = [(1, copied), (2, copied), (2, alone), (None, copied), (3, None), (4, ""), (4, "an other text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for dropped in (exact_dedup.drop_copies(docs), simhash.keep_one(docs)):
        left = [tuple(r) for r in dropped.collect()]
        assert {t or "" for _, t in left} == {copied, alone, "", "an other text"}
        assert len(left) < len(rows) and (2, copied) not in left
