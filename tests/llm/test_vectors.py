"""Vector search and near-duplicate groups equal brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.llm import near_vectors, search

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, block string"


@pytest.fixture(scope="module")
def table(spark):
    """Made-up vectors: scattered ones, tight groups, ties, and unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 8))
    x = np.r_[rng.standard_normal((150, 8)), centres[rng.integers(0, 6, 150)] + 0.15 * rng.standard_normal((150, 8))]
    x[7] = x[3]
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), 0, None, None) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(1000 + i, v, 0, None, None) for i, v in enumerate(odd)] + [rows[5], (None, [1.0] * 8, 0, None, None)]
    return spark.createDataFrame(rows, SCHEMA), x.astype(float)


def test_search_equals_brute_force(table):
    df, x = table
    df = df.where("vec_id is null or vec_id not in (1001, 1002)")
    got = search.top_matches(df, df.where("vec_id % 10 = 3"), k=4, pivots=5, ring_rows=16, query_rows=7).orderBy("query_id", "rank").collect()
    whole = np.floor(256 * x).astype(int)
    scores, want = whole @ whole.T, []
    for q in range(3, 300, 10):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:4]
        want += [(q, r, i, scores[q, i]) for r, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want
    assert search.top_matches(df.limit(0), df.limit(0)).count() == 0


def test_groups_equal_brute_force(table):
    df, x = table
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.linked_groups(df, 0.9, leaf_rows=20).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(links, group, 999).min(1))
    assert all(got[i] == (links[i].sum(), group[i]) for i in range(300))
    assert all(got[i] == (0, i) for i in range(1000, 1006)) and len(got) == 306
    assert near_vectors.linked_groups(df.limit(0)).count() == 0
    assert near_vectors.linked_groups(df.where(F.col("vec_id") >= 1000)).count() == 6


def test_far_nodes_are_pruned():
    points = near_vectors.unit(np.array([[1, 0, 0], [1, 0.1, 0], [0, 1, 0], [0, 1, 0.1]], float))
    tree = near_vectors.cover_tree(points, np.arange(4), 0, 2.0)
    near_vectors.set_cover(tree, points, {})
    assert close(near_vectors.close_leaves(tree, tree, points, 0.2)) == {(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (3, 3)}


def close(pairs):
    return {(int(a), int(b)) for a, b in pairs}


def test_a_block_is_sent_once_to_each_group(table, monkeypatch):
    df, sent = table[0], []
    deal = type(df).repartitionById
    monkeypatch.setattr(type(df), "repartitionById", lambda rows, *by: sent.append(rows) or deal(rows, *by))
    near_vectors.linked_groups(df, 0.9, leaf_rows=5)
    blocks = sent[0].select("block").distinct().count()
    assert blocks > 40 and sent[0].count() <= near_vectors.GROUPS * blocks
