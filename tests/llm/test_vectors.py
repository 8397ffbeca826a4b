"""Clusters and hard negatives against brute force over all pairs."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightmart.llm import centroids, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, key string, x string, n int, cluster int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, l, "k", "x", 1, 2) for i, v, l in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of near ones, a crowd of equal ones, repeated ids, nulls, odd lengths and odd numbers."""
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + draw.normal(size=8) * 0.4).astype(np.float32).tolist(), i % 4) for i in range(400)]
    rows += [(1000 + i, [0.5] * 8, i % 3) for i in range(150)]
    rows += [rows[3], rows[200], (0, [0.25] * 8, 1), (600, [0.0] * 8, 2), (601, [-1.0] * 8, 9)]
    rows += [(700, None, 1), (701, [1.0, None] + [0.0] * 6, 1), (702, [math.nan] * 8, 1), (703, [math.inf] * 8, 1),
             (704, [1.0] * 5, 1), (705, [], 1), (706, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    return rows


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


@pytest.mark.parametrize("n_clusters", [5, 900])
def test_clusters_match_brute_force(spark, rows, n_clusters):
    kept = [(i, w) for i, v, _ in rows if (w := whole(v)) is not None and len(w) == 8]
    digest = lambda i: hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest()
    middle = [w for _, w in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:n_clusters]]
    near = lambda w: min((sum((a - b) ** 2 for a, b in zip(w, c, strict=True)), n) for n, c in enumerate(middle))
    for _ in range(3):
        members = defaultdict(list)
        for _, w in kept:
            members[near(w)[1]].append(w)
        for number, own in members.items():
            middle[number] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [(i, *near(w)[::-1]) for i, w in kept]
    inertia = Counter()
    for _, number, distance in found:
        inertia[number] += distance
    expected = Counter(
        (i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[n])).encode()).hexdigest())
        for i, n, d in found)
    result = centroids.cluster(table(spark, rows), n_clusters=n_clusters, rounds=3, width=8, n_pivots=3)
    assert Counter(map(tuple, result.collect())) == expected


def test_few_or_no_vectors_still_cluster(spark, rows):
    assert centroids.cluster(table(spark, [])).count() == 0
    assert centroids.cluster(table(spark, rows)).count() == 0  # none has 64 components
    one = centroids.cluster(table(spark, [(1, [0.5, 1.0], 0)]), width=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in one] == [(0, 0, 0)]


def test_hard_negatives_match_brute_force_for_any_block_size(spark, rows):
    items = [(k, i, w, l) for k, (i, v, l) in enumerate(rows) if i is not None and l is not None and (w := whole(v)) is not None]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = Counter()
    for key, anchor, x, label in items:
        if anchor % 20:
            continue
        scored = sorted((-score(x, w), i, l, k) for k, i, w, l in items)
        for own, positive, *_ in [s for s in scored if s[2] == label and s[3] != key][:5]:
            fitting = [(s, i) for s, i, l, _ in scored if l != label and 30 * -own <= 100 * -s <= 90 * -own][:10]
            expected.update((anchor, positive, r, i, -own, -s) for r, (s, i) in enumerate(fitting, 1))
    anchors = hard_negatives.F.col("vec_id") % 20 == 0
    for block in (4096, 7):
        result = hard_negatives.mine(table(spark, rows), anchors, block_anchors=block)
        assert Counter(map(tuple, result.collect())) == expected
    assert hard_negatives.mine(table(spark, []), anchors).count() == 0


def test_the_index_loses_no_row_at_any_threshold():
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(300, 40)) * draw.uniform(0, 90, size=(300, 1))).astype(np.int64)
    index = hard_negatives.Index(x)
    for query in x[:20]:
        scores = x @ query
        for least in (-10**6, 0, 1, int(np.sort(scores)[-10]), int(scores.max()), int(scores.max()) + 1):
            places, found = index.reaching(query, least)
            assert sorted(places) == np.flatnonzero(scores >= least).tolist() and (found == scores[places]).all()
