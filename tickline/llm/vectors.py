"""Blocks of embedding vectors that tasks compare as matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = "node int, low double, high double, norm double, ids binary, vectors binary"
BLOCK_NAMES = ["node", "low", "high", "norm", "ids", "vectors"]


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors without null or non-finite components, one per id.

    A repeated id counts once, with its least vector; rows without an id are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad) \
                     .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def longest(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 1


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = np.asarray(column.flatten(), dtype=float)
    return out


def sample(vectors: DataFrame, n: int, dims: int) -> np.ndarray:
    """At most n vectors, chosen by a hash of the id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).select("embedding").toArrow()
    return matrix(rows.column(0).combine_chunks(), dims)


def blocks(vectors: DataFrame, dims: int, prepare: Callable[[np.ndarray], np.ndarray],
           place: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], rows: int, tasks: int, number: str = "float64") -> DataFrame:
    """Vectors sorted by node and distance to its centre, cut into blocks of at most ``rows`` within a node.

    ``prepare`` makes the vectors to store, as numbers of type ``number``; ``place`` gives their nodes and distances.
    A node with any share of all vectors spreads over as many blocks as it needs.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = prepare(matrix(b.column(1), dims))
            node, distance = place(found)
            yield pa.RecordBatch.from_arrays([pa.array(node.astype(np.int32)), pa.array(distance), b.column(0),
                                              pa.array([v.tobytes() for v in found.astype(number)], pa.binary())], ["node", "distance", "vec_id", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if held and (len(held) == rows or held[0][0] != row[0]):
                    yield block(held)
                    held = []
                held.append(row)
        if held:
            yield block(held)

    def block(held: list[tuple]) -> pa.RecordBatch:
        node, distances, ids, vectors = zip(*held)
        data = b"".join(vectors)
        norm = float(np.sqrt((np.frombuffer(data, number).astype(float).reshape(len(ids), -1) ** 2).sum(1).max()))
        columns = [[node[0]], [distances[0]], [distances[-1]], [norm], [np.array(ids, np.int64).tobytes()], [data]]
        types = [pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], BLOCK_NAMES)

    placed = vectors.select("vec_id", "embedding").mapInArrow(locate, "node int, distance double, vec_id bigint, vector binary")
    return placed.repartitionByRange(tasks, "node", "distance", "vec_id").sortWithinPartitions("node", "distance", "vec_id") \
                 .mapInArrow(cut, BLOCK).withColumn("block", F.monotonically_increasing_id())


def unpacked(ids: bytes, vectors: bytes, number: str = "float64") -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, number).astype(float).reshape(len(numbers), -1)


def compare(left: DataFrame, right: DataFrame, pairs: DataFrame, schema: str, names: list[str],
            begin: Callable[[int, np.ndarray, np.ndarray], object], step: Callable[[object, int, float, np.ndarray, np.ndarray], Iterable],
            end: Callable[[object], Iterable], spread: int = 8) -> DataFrame:
    """Run ``step`` on every pair (a, b, bound) of a left and a right block, in order of falling bound.

    A left block's partners are dealt to up to ``spread`` tasks; each gets the left
    block first and then its partners one by one, so a task holds two blocks at a time.
    ``begin``, ``step`` and ``end`` return columns of result rows.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(spread)))
    first = dealt.select("a", "part").distinct().join(left.select(F.col("block").alias("a"), "ids", "vectors"), "a") \
                 .select("a", "part", F.lit(float("inf")).alias("bound"), F.lit(-1).cast("bigint").alias("b"), "ids", "vectors")
    rest = dealt.join(right.select(F.col("block").alias("b"), "ids", "vectors"), "b").select("a", "part", "bound", "b", "ids", "vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            for i in range(batch.num_rows):
                a, _, bound, b, ids, vectors = (c[i].as_py() for c in batch.columns)
                if b < 0:
                    yield from tables(end(state) if state is not None else None)
                    state = begin(a, *unpacked(ids, vectors))
                else:
                    yield from tables(step(state, b, bound, *unpacked(ids, vectors)))
        yield from tables(end(state) if state is not None else None)

    def tables(columns: Iterable | None) -> Iterator[pa.RecordBatch]:
        if columns is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return first.unionByName(rest).repartition("a", "part").sortWithinPartitions("a", "part", F.desc("bound"), "b").mapInArrow(run, schema)


def compare_groups(stored: DataFrame, pairs: DataFrame, groups: int, schema: str, names: list[str],
                   step: Callable[[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], bool], Iterable | None],
                   number: str = "float64") -> DataFrame:
    """Run ``step`` on every pair (a, b) of stored blocks, a <= b; it gets the ids and vectors of both and whether they are the same.

    Neighbouring blocks form ``groups``. The pairs between two groups are one task, which
    holds the first group's blocks and takes the second one's one by one. So a block is sent
    once to each group, not once to each partner. ``step`` returns columns of result rows.
    """
    last = stored.select(F.max(F.shiftright("block", 33))).first()[0] or 0  # the partition in which a block was numbered

    def group(block: str) -> Column:
        return F.floor(F.shiftright(block, 33) * groups / (last + 1)).cast("int")

    tile = (group("b") * (group("b") + 1) / 2).cast("int") + group("a")  # numbered as in a triangle
    placed = pairs.select(tile.alias("tile"), "a", "b", (group("a") == group("b")).alias("within"))
    taken = placed.groupBy("tile", F.col("b").alias("block"), F.col("within").alias("held")).agg(F.collect_list("a").alias("partners"))
    held = placed.select("tile", F.col("a").alias("block"), F.lit(True).alias("held"), F.array().cast("array<bigint>").alias("partners")).distinct()
    needed = taken.unionByName(held).groupBy("tile", "block").agg(F.bool_or("held").alias("held"), F.flatten(F.collect_list("partners")).alias("partners"))
    sent = needed.join(stored.select("block", "ids", "vectors"), "block").select("tile", "block", "held", "partners", "ids", "vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first = None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                tile, block, keep, partners, ids, vectors = (c[i].as_py() for c in batch.columns)
                if tile != now:
                    now, first = tile, {}
                own = unpacked(ids, vectors, number)
                if keep:
                    first[block] = own
                for a in partners:
                    columns = step(first[a], own, a == block)
                    if columns is not None:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return sent.repartitionById(groups * (groups + 1) // 2, "tile").sortWithinPartitions("tile", "block").mapInArrow(run, schema)
