"""Exact groups of near-duplicate embeddings by a dual traversal of a cover tree."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.llm.storage import read_table, write_table
from tickline.llm.vectors import blocks, compare_groups, longest, sample, usable
from tickline.operators.graph import connected_components
from tickline.session import ship_package


GROUPS = 6  # of blocks: each two are compared in one task
GROUP_BYTES = 1 << 27  # most that a task holds of one group, as doubles


@dataclass
class Node:
    """A ball around a centre; children lie within the parent's radius and have half of it."""

    centre: int
    radius: float
    children: list["Node"] = field(default_factory=list)
    cover: float = 0.0  # largest distance from the centre to a vector below the node


def cover_tree(points: np.ndarray, members: np.ndarray, centre: int, radius: float) -> Node:
    """Tree over the points of a bounded sample; its leaves are single points or equal ones."""
    node = Node(centre, radius)
    rest = members[members != centre]
    if len(rest) and radius > 1e-3:
        heads, left = [centre], members
        while len(left):  # each child takes the points within its radius that no earlier child has
            head = centre if len(heads) == 1 and centre in left else left[0]
            near = np.linalg.norm(points[left] - points[head], axis=1) <= radius / 2
            node.children.append(cover_tree(points, left[near], head, radius / 2))
            left = left[~near]
            heads.append(head)
    return node


def leaves(node: Node) -> list[Node]:
    return [leaf for child in node.children for leaf in leaves(child)] if node.children else [node]


def set_cover(node: Node, points: np.ndarray, reach: dict[int, float]) -> None:
    """Covering radii from the leaves up; ``reach`` is each leaf's largest distance to a vector assigned to it."""
    node.cover = reach.get(node.centre, 0.0) if not node.children else 0.0
    for child in node.children:
        set_cover(child, points, reach)
        node.cover = max(node.cover, float(np.linalg.norm(points[node.centre] - points[child.centre])) + child.cover)


def close_leaves(a: Node, b: Node, points: np.ndarray, within: float) -> set[tuple[int, int]]:
    """Dual traversal: pairs of leaves that may hold vectors within the distance."""
    found, waiting = set(), [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if np.linalg.norm(points[a.centre] - points[b.centre]) > a.cover + b.cover + within + 1e-9:
            continue
        if not a.children and not b.children:
            found.add((min(a.centre, b.centre), max(a.centre, b.centre)))
        elif a is b:
            waiting += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif a.children and (not b.children or a.radius >= b.radius):
            waiting += [(x, b) for x in a.children]
        else:
            waiting += [(a, x) for x in b.children]
    return found


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_groups(embeddings: DataFrame, cosine: float = 0.9, leaf_rows: int = 2048, max_leaves: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id): how many vectors have at least this cosine with each, and its linked group.

    A cover tree over a sample (one vector for ``leaf_rows``, at most ``max_leaves``)
    has levels of halving radii. Every vector goes to its nearest leaf, which is
    stored in blocks of ``leaf_rows``. Pairs of nodes too far apart for their covering
    radii are pruned with all below them; the remaining pairs of blocks are compared
    in full, so links are exact whatever the sample. A pair of blocks returns link
    counts and one edge per vector to its group within the pair, not the links.

    The group is named by the smallest vec_id that links reach. Vectors that are null,
    zero, or hold null or non-finite components have no links. One row per vec_id; a
    repeated id counts once, with its least vector. Shorter vectors count as filled up
    with zeros.
    """
    ship_package(embeddings.sparkSession)
    vectors = usable(embeddings).where(F.exists("embedding", lambda x: x != 0))
    dims, n = longest(vectors), vectors.count()
    everyone = embeddings.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("node")).distinct()
    points = unit(sample(vectors, min(max_leaves, -(-n // leaf_rows)), dims)) if n else np.zeros((0, dims))
    if not n:
        return everyone.select(F.col("node").alias("vec_id"), F.lit(0).cast("bigint").alias("n_links"), F.col("node").alias("component_id"))
    tree = cover_tree(points, np.arange(len(points)), 0, 2.0)
    ends = np.array([leaf.centre for leaf in leaves(tree)])

    def place(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d = np.sqrt(np.maximum(2 - 2 * unit(x) @ points[ends].T, 0))
        return ends[d.argmin(1)], d.min(1)

    single = isinstance(embeddings.schema["embedding"].dataType.elementType, T.FloatType)
    number = "float32" if single else "float64"  # as precise as the input
    stored = write_table(blocks(vectors, dims, lambda x: x, place, leaf_rows, max(GROUPS, n // (4 * leaf_rows)), number), "vector-blocks")
    reach = {r["node"]: r["high"] for r in stored.groupBy("node").agg(F.max("high").alias("high")).collect()}  # one row a leaf
    set_cover(tree, points, reach)
    close = close_leaves(tree, tree, points, float(np.sqrt(2 - 2 * cosine)))
    near = embeddings.sparkSession.createDataFrame([(int(a), int(b)) for a, b in close], "node_a int, node_b int")
    outline = stored.select("node", "block")
    pairs = near.join(outline.select(F.col("node").alias("node_a"), F.col("block").alias("x")), "node_a") \
                .join(outline.select(F.col("node").alias("node_b"), F.col("block").alias("y")), "node_b") \
                .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()

    def step(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], same: bool) -> tuple | None:
        (own, y), (ids, x) = left, right
        hits = (y @ x.T) / (np.linalg.norm(y, axis=1)[:, None] * np.linalg.norm(x, axis=1)) >= cosine
        if same:
            np.fill_diagonal(hits, False)
        if not hits.any():
            return None
        rows, columns = np.flatnonzero(hits.any(1)), np.flatnonzero(hits.any(0))
        hits, own, ids = hits[np.ix_(rows, columns)], own[rows], ids[columns]
        groups, others, before = own.copy(), ids.copy(), None
        none = np.iinfo(np.int64).max
        while before is None or (groups != before).any():  # least id reached over links within the two blocks
            before = groups
            others = np.minimum(others, np.where(hits, groups[:, None], none).min(0))
            groups = np.minimum(groups, np.where(hits, others, none).min(1))
        links, theirs = hits.sum(1), hits.sum(0)
        return (own, links, groups) if same else (np.r_[own, ids], np.r_[links, theirs], np.r_[groups, others])

    groups = max(GROUPS, -(-n * dims * 8 // GROUP_BYTES))
    found = write_table(compare_groups(stored, pairs, groups, "node bigint, links bigint, least bigint", ["node", "links", "least"],
                                       step, number), "vector-links")
    linked = found.select("node").distinct()
    components = connected_components(linked, found.select(F.col("node").alias("src"), F.col("least").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node")
    return everyone.join(counts, "node", "left").select(F.col("node").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
                                                        F.coalesce("component", "node").alias("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and linked group, and whether it is the one to keep."""
    return linked_groups(read_table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
