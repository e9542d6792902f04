"""Trie of the turns that conversations start with, from the common prefixes of neighbours in sorted order.

Conversations are sorted by their turns, so those that share a prefix stand together. For
neighbours, the number of turns they share is known; a sparse table answers the least of any
stretch of these numbers. With it each prefix finds, by binary search to the left and to
the right, the interval of its members, and everything else about it follows from sums over
that interval. Sorted conversations are worked on in blocks; what prefixes that cross
the border of a block have in each block is added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickline.llm.storage import broadcast_if_small, write_table
from tickline.session import ship_package

DIGEST = 16  # bytes that stand for a turn in a path
BLOCK_TURNS = 200_000

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
FOUND = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                   *((c, pa.int64()) for c in SUMS), ("first_end", pa.int64()), ("ends", pa.string())])
FOUND_DDL = ("key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
             "n_leaves bigint, saved_tokens bigint, first_end bigint, ends string")


class SparseTable:
    """Least value of any stretch of an array, from the least values of all stretches of 1, 2, 4, ... elements."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.frexp(end - start)[1] - 1
        out = np.empty(len(start), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << k)])
        return out

    def reach(self, start: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row, from ``start`` to the right (step 1) or left (-1), are at least ``depth``."""
        n, at = len(self.levels[0]), start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            width = 1 << k
            low = at if step > 0 else at - width + 1
            inside = (low >= 0) & (low + width <= n)
            least = self.levels[k][np.where(inside, low, 0)]
            at = np.where(inside & (least >= depth), at + step * width, at)
        return np.abs(at - start)


@dataclass
class Block:
    """Neighbouring conversations in sorted order; ``shared`` and ``before`` are the first one's with the conversation before the block."""

    ids: np.ndarray
    paths: list[bytes]
    sizes: np.ndarray  # characters of all turns, one conversation after the other
    shared: int  # turns in common; -1 if no conversation comes before
    before: int  # turns of the conversation before


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """For each path but the first, how many leading turns it has in common with the one before it."""
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    codes = np.unique(np.frombuffer(b"".join(paths), dtype=f"V{DIGEST}"), return_inverse=True)[1] if lengths.any() else np.empty(0, dtype=np.int64)
    shared, going, depth = np.zeros(len(paths), dtype=np.int64), np.arange(1, len(paths)), 0
    while len(going):
        going = going[np.minimum(lengths[going], lengths[going - 1]) > depth]
        going = going[codes[starts[going] + depth] == codes[starts[going - 1] + depth]]
        depth += 1
        shared[going] = depth
    return shared[1:]


def block_prefixes(block: Block) -> pa.RecordBatch:
    """Every prefix that a block's conversations start with, as seen in this block.

    Those whose interval ends inside the block are complete. The others have a
    key, by which their parts in other blocks are found, and the ids of
    conversations that end there instead of their digest.
    """
    n = len(block.ids)
    lengths = np.array([len(p) // DIGEST for p in block.paths])
    shared = np.r_[block.shared, shared_turns(block.paths)]  # with the conversation before, in or outside the block
    previous = np.r_[block.before, lengths[:-1]]
    inside = np.r_[-1, shared[1:]]

    # A prefix is looked at where it first occurs in the block: at every depth that the conversation before doesn't share.
    new = lengths - inside
    offset = np.cumsum(new) - new
    at = np.repeat(np.arange(n), new)
    depth = np.arange(len(at)) - np.repeat(offset - inside - 1, new)
    common = SparseTable(inside)
    end = at + 1 + common.reach(at + 1, depth, 1)
    born = (at > 0) | (depth > block.shared)  # else it occurs in an earlier block already
    others = at + born  # the members other than the conversation that brings the prefix in

    up = np.flatnonzero(depth > 0)
    parent_at = at[up] - common.reach(at[up], depth[up] - 1, -1)
    parent = offset[parent_at] + depth[up] - 1 - inside[parent_at] - 1
    parent_of = np.full(len(at), -1)
    parent_of[up] = parent

    turn_ends = np.r_[0, np.cumsum(block.sizes)]
    starts = np.cumsum(lengths) - lengths

    def characters(rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return turn_ends[starts[rows] + turns] - turn_ends[starts[rows]]

    branches = np.r_[0, np.cumsum((lengths > shared) & (previous > shared) & (shared >= 0))]
    repeated = np.r_[0, np.cumsum(characters(np.arange(n), np.maximum(shared, 0)))]
    least_id = SparseTable(block.ids).least(at, end)
    same = np.r_[False, (shared[1:] == lengths[1:]) & (lengths[:-1] == lengths[1:])]
    run_end = np.r_[np.flatnonzero(~same)[1:], n]
    ends = np.where(depth == lengths[at], run_end[np.cumsum(~same)[at] - 1], at)

    open_ = ~born | (end == n)
    keys = [hashlib.md5(block.paths[i][:DIGEST * d]).digest() if o else None for i, d, o in zip(at.tolist(), depth.tolist(), open_.tolist())]
    texts = list(map(str, block.ids.tolist()))
    joined = [",".join(texts[i:j]) for i, j in zip(at.tolist(), ends.tolist())]
    joined = [t if o else hashlib.sha256(t.encode()).hexdigest() for t, o in zip(joined, open_.tolist())]
    has_parent = parent_of >= 0
    parent_open = has_parent & open_[parent_of]
    columns = [
        pa.array(keys, pa.binary()), pa.array([keys[p] if o else None for p, o in zip(parent_of.tolist(), parent_open.tolist())], pa.binary()),
        pa.array(depth), pa.array(least_id), pa.array(least_id[parent_of], mask=parent_open | ~has_parent), pa.array(end - at),
        pa.array(np.bincount(parent_of[has_parent & born], minlength=len(at))), pa.array(born + branches[end] - branches[others]),
        pa.array(repeated[end] - repeated[others] - (end - others) * characters(at, np.maximum(depth - 1, 0))),
        pa.array(block.ids[at], mask=ends == at), pa.array(joined)]
    return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, FOUND)], schema=FOUND)


def paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): the turns of every conversation in order, as digests and as numbers of characters."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.md5(role), F.md5(text)))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # 20 bytes a turn
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The nodes of the trie of conversation prefixes: every distinct sequence of first turns (role and text), and the empty one.

    ``turns`` holds conv_id, turn, role and text; a conversation's turns are ordered by turn, null first, and ties by what
    they say. Null roles and texts are empty; rows without a conv_id are left out; a repeated row is a turn of its own.
    ``conversations`` may name conversations without turns. Tables without conversations have no nodes.

    Returns per node: conv_id (its smallest member), depth, parent_conv_id (the parent's conv_id), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (characters that its subtree's nodes would not have to
    repeat) and ends_sha256 (digest of the ids of conversations that end there).
    """
    spark = turns.sparkSession
    ship_package(spark)
    ranges = paths(turns, conversations).repartitionByRange("path", "conv_id").withColumn("part", F.spark_partition_id())
    ranges = write_table(ranges, "conversation-paths")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part, first, last = (c.to_pylist() for c in b.columns)
            shared = [-1 if y is None else int(shared_turns([y, x])[0]) for x, y in zip(first, last)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(shared, pa.int64()), pa.array([len(y or b"") // DIGEST for y in last], pa.int64())],
                                             ["part", "shared", "before"])

    borders = ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")) \
                    .select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("last")) \
                    .mapInArrow(neighbours, "part int, shared bigint, before bigint")
    border = {r.part: (r.shared, r.before) for r in borders.collect()}  # two numbers a shuffle partition

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, previous = None, b""
        ids, held, sizes, total = [], [], [], 0

        def block() -> pa.RecordBatch:
            shared, before = border[part] if previous is None else (int(shared_turns([previous, held[0]])[0]), len(previous) // DIGEST)
            return block_prefixes(Block(np.array(ids), list(held), np.array([s for row in sizes for s in row], dtype=np.int64), shared, before))

        for b in batches:
            for p, conv_id, path, size in zip(*(c.to_pylist() for c in b.columns)):
                if held and (p != part or total > block_turns):
                    yield block()
                    previous = held[-1]
                    ids, held, sizes, total = [], [], [], 0
                if p != part:
                    part, previous = p, None
                total += len(size) + 1
                ids.append(conv_id)
                held.append(path)
                sizes.append(size)
        if held:
            yield block()

    found = write_table(ranges.repartition("part").sortWithinPartitions("part", "path", "conv_id").select("part", "conv_id", "path", "sizes")
                              .mapInArrow(blocks, FOUND_DDL), "conversation-prefixes")
    whole, pieces = found.where("key IS NULL"), found.where("key IS NOT NULL")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for b in batches:
            rows = []
            for k, ends in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if k != key:
                    rows += [] if key is None else [(key, state.hexdigest())]
                    key, state = k, hashlib.sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.string()))], ["key", "ends"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends"])

    # A prefix's parts arrive in the order of their ids and are digested one by one, however many conversations end there.
    ended = pieces.where("first_end IS NOT NULL").select("key", "ends", "first_end").repartition("key").sortWithinPartitions("key", "first_end") \
                  .select("key", "ends").mapInArrow(digests, "key binary, ends string")
    crossing = pieces.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *(F.sum(c).alias(c) for c in SUMS))
    crossing = write_table(crossing.join(ended, "key", "left").withColumn("ends", F.coalesce("ends", F.sha2(F.lit(b""), 256))), "crossing-prefixes")
    parents = broadcast_if_small(crossing.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    nodes = whole.drop("key", "first_end").unionByName(crossing.drop("key").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    below = nodes.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key")
    return nodes.where("parent_key IS NULL").drop("parent_key").unionByName(below.drop("parent_key")).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.col("ends").alias("ends_sha256"))
