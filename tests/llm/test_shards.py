"""Shards by jump consistent hashing."""

import zlib
from collections import Counter

import numpy as np

from flightmart.llm import shards
from tests.llm.conftest import TEXTS


def plain_jump(key, n):
    """The published loop, one key at a time."""
    place, reach = -1, 0
    while reach < n:
        place = reach
        key = (key * 2862933555777941757 + 1) % 2**64
        reach = int((place + 1) * (2**31 / ((key >> 33) + 1)))
    return place


def test_jumps_match_the_loop_and_move_only_into_a_new_shard():
    keys = np.random.default_rng(3).integers(0, 2**64, 20_000, np.uint64)
    for n in (1, 2, 8, 1000):
        found, grown = shards.jump(keys, n), shards.jump(keys, n + 1)
        assert found[:500].tolist() == [plain_jump(int(k), n) for k in keys[:500]]
        assert set(grown[found != grown].tolist()) <= {n}
    counts = np.bincount(shards.jump(keys, 8), minlength=8)
    assert counts.min() > 2300 and counts.max() < 2700


def test_every_row_gets_a_shard_and_a_slot_of_its_own(docs, no_docs):
    rows = shards.assign_shards(docs).collect()
    data = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in TEXTS)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == data
    for shard in {r.shard for r in rows}:
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        runs = [r.text_crc32 for r, after in zip(own, [*own[1:], None]) if not after or after.text_crc32 != r.text_crc32]
        assert len(runs) == len(set(runs))
    assert all(r.grown_shard in (r.shard, 8) and r.law == "key" for r in rows)
    assert shards.assign_shards(no_docs).count() == 0
