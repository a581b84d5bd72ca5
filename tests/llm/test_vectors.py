"""Vector operators against brute force, on small made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverwise.llm.nearest import nearest_vectors
from coverwise.llm.vector_dedup import _near_blocks, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, component string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    found = []
    for i in range(600):  # every base vector has near copies at several distances
        v = base[i % 60] + rng.normal(size=16) * (0.05 + 0.4 * (i % 7) / 7)
        found.append((i, [float(x) for x in v], i % 3 if i % 11 else None, "x"))
    odd = [(600, None, 1, "x"), (601, [0.0] * 16, 1, "x"), (602, [float("nan")] + [1.0] * 15, 1, "x"),
           (603, [None] + [1.0] * 15, 1, "x"), (604, [], 1, "x"), (605, [1.0, 2.0], 1, "x"), (606, [2.0, 4.0], 1, "x"),
           (None, [1.0] * 16, 1, "x"), (607, [1e200] * 16, 1, "x"), (608, [1e-200] * 16, 1, "x")]
    return found + odd + found[:5]


def _valid(vector):
    return bool(vector) and None not in vector and np.isfinite(vector).all() and any(vector)


def test_links_and_components_match_brute_force(spark, rows):
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    by_id = {r[0]: r for r in rows if r[0] is not None}
    assert set(got) == set(by_id)
    links = {i: set() for i in by_id}
    for a in by_id.values():
        for b in by_id.values():
            if a[0] < b[0] and a[2] is not None and a[2] == b[2] and _valid(a[1]) and _valid(b[1]) and len(a[1]) == len(b[1]):
                x, y = (np.array(v) / max(map(abs, v)) for v in (a[1], b[1]))
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    assert any(len(x) > 1 for x in links.values()) and links[605] == {606} and links[607] == {608}
    for i, near in links.items():
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(near), min(reached), i == min(reached))


def test_near_blocks_are_each_paired_once(spark):
    rng = np.random.default_rng(8)
    low = rng.uniform(-1, 0.9, size=(300, 6))
    high = np.minimum(1, low + rng.uniform(0, 0.6, size=low.shape))
    blocks = spark.createDataFrame([(i, i % 2, 6, low[i].tolist(), high[i].tolist()) for i in range(300)],
                                   "block long, label int, dim int, low array<double>, high array<double>")
    for reach in (0.14, 1e-9):
        gap = np.maximum(0, np.maximum(low[:, None] - high, low - high[:, None]))
        near = {(i, j) for i, j in np.argwhere((gap ** 2).sum(axis=2) <= reach).tolist() if i <= j and i % 2 == j % 2}
        found = [tuple(r) for r in _near_blocks(blocks, reach).collect()]
        assert len(near) >= 300 and sorted(found) == sorted(near)


def test_nearest_match_brute_force(spark, rows):
    rows = [r for r in rows if r[0] not in (607, 608)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 10).collect()
    by_id = {r[0]: np.array(r[1]) for r in rows if r[0] is not None and _valid(r[1])}
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in by_id if i % 50 == 0}
    for query, near in got.items():
        gaps = [(float(np.sqrt(((v - by_id[query]) ** 2).sum())), i) for i, v in by_id.items() if i != query and len(v) == 16]
        assert near == [(i, score) for score, i in sorted(gaps)[:10]]


def test_ties_go_to_the_smaller_id_and_few_candidates_are_all_returned(spark):
    data = spark.createDataFrame([(0, [1.0, 0.0], 0, ""), (3, [0.0, 1.0], 0, ""), (2, [0.0, 1.0], 0, "")], SCHEMA)
    found = nearest_vectors(data, F.col("vec_id") == 0, 10).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0
    assert nearest_vectors(none, F.lit(True)).count() == 0
