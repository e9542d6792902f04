"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickline.llm.storage import read_table, write_table
from tickline.llm.vectors import blocks, compare, longest, sample, usable
from tickline.session import ship_package


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors: in doubles while those are exact, else in 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def top_matches(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, pivots: int = 64,
                ring_rows: int = 2048, query_rows: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of greatest inner product with each query, other than itself.

    Components are turned into floor(scale * x) first. Every vector is keyed by its
    nearest pivot (``pivots`` vectors, chosen by a hash of the id) and its distance to
    it, and each pivot's vectors are cut into rings of growing distance. For a query
    q and a ring at distances [low, high] from pivot p, the triangle inequality gives
    |q - x| >= gap, the distance of |q - p| from that range, so the score
    (|q|^2 + |x|^2 - |q - x|^2) / 2 has an upper bound. Rings are visited from the
    highest bound down, until none can reach a query's k-th score.

    Equal scores go to the smaller vec_id. Vectors that are null or hold null or
    non-finite components take no part; shorter ones count as filled up with zeros.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = usable(embeddings)
    dims, n = longest(vectors), vectors.count()
    whole = lambda x: np.floor(scale * x)
    centres = whole(sample(vectors, pivots, dims))

    def distances(x: np.ndarray) -> np.ndarray:
        squares = (x ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * x @ centres.T
        return np.sqrt(np.maximum(squares, 0))

    def place(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d = distances(x) if len(centres) else np.zeros((len(x), 1))
        return d.argmin(1), d.min(1)

    rings = write_table(blocks(vectors, dims, whole, place, ring_rows, max(1, n // (4 * ring_rows))), "rings")
    asked = usable(queries)
    asking = write_table(blocks(asked, dims, whole, lambda x: (np.zeros(len(x), int), place(x)[0].astype(float)), query_rows, 4), "queries")
    outline = rings.select(F.col("block").alias("b"), "node", "low", "high", "norm")

    @F.udf("array<struct<least:double,most:double>>")
    def reach(vectors: bytes, size: int) -> list[tuple[float, float]]:
        d = distances(np.frombuffer(vectors).reshape(size, -1))
        return list(zip(d.min(0).tolist(), d.max(0).tolist()))

    spans = asking.select(F.col("block").alias("a"), F.col("norm").alias("own"),
                          reach("vectors", (F.octet_length("ids") / 8).cast("int")).alias("reach"))
    at = F.col("reach")[F.col("node")]
    gap = F.greatest(F.lit(0.0), F.col("low") - at["most"], at["least"] - F.col("high"))
    bound = (F.col("own") ** 2 + F.col("norm") ** 2 - gap ** 2) / 2
    pairs = spans.join(outline).select("a", "b", bound.alias("bound"))  # outlines of blocks, not vectors

    def begin(a: int, ids: np.ndarray, x: np.ndarray) -> dict:
        return {"ids": ids, "x": x, "least": np.full(len(ids), -np.inf), "found": (np.zeros(0, int),) * 3}

    def step(s: dict, b: int, bound: float, ids: np.ndarray, x: np.ndarray) -> None:
        if bound * (1 + 1e-9) + 1 < s["least"].min():
            return None
        scores = products(s["x"], x)
        open_ = s["ids"][:, None] != ids
        masked = np.where(open_, scores, np.iinfo(np.int64).min)
        cut = np.partition(masked, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), np.iinfo(np.int64).min)
        q, v = np.nonzero(open_ & (masked >= np.maximum(cut, s["least"])[:, None]))
        q, score, vec = (np.concatenate(p) for p in zip(s["found"], (q, scores[q, v], ids[v])))
        order = np.lexsort((vec, -score, q))
        q, score, vec = q[order], score[order], vec[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        s["found"] = q[rank < k], score[rank < k], vec[rank < k]
        s["least"][q[rank == k - 1]] = score[rank == k - 1]
        return None

    def end(s: dict) -> tuple:
        q, score, vec = s["found"]
        return s["ids"][q], vec, score

    best = compare(asking, rings, pairs, "query_id bigint, vec_id bigint, score bigint", ["query_id", "vec_id", "score"], begin, step, end)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    embeddings = read_table(spark, root, "embeddings")
    return top_matches(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
