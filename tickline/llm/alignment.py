"""Alignment of the tokens that two tokenizers give the same text, and how common each pair of linked tokens is.

A text is cut at the byte offsets where tokens of both end. The tokens of a byte
range form a fragment: tokens before its first such offset, finished groups, and
tokens after its last. Fragments of neighbouring ranges compose, in any order of
composition, so very long texts are aligned in parts by many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.storage import read_table, write_table
from tickline.llm.vocabulary import SPLIT_PATTERN, Vocabulary, load_vocabulary
from tickline.session import ship_package

RANGE_BYTES = 1 << 16
COMPOSED_AT_ONCE = 8
FREQUENT_PAIRS = 1_000_000
SEPARATORS = ",|;"  # between tokens of one side, between the sides of a group, after a group

NONE = np.empty((2, 0), dtype=np.int64)


@dataclass(frozen=True)
class Sizes:
    """Vocabulary sizes of both tokenizers; a linked pair of tokens is one number, a * size of B + b."""

    a: int
    b: int

    @property
    def pair_type(self) -> np.dtype:
        return np.min_scalar_type(self.a * self.b)


@lru_cache(maxsize=2)
def written_ids(sizes: Sizes) -> list[bytes]:
    return [f"{i}{s}".encode() for i in range(max(sizes.a, sizes.b)) for s in SEPARATORS]


@dataclass(frozen=True)
class TokenizerFiles:
    """What tasks need to build both tokenizers."""

    vocabulary: Vocabulary
    model: bytes

    @classmethod
    def read(cls, folder: str | None, names: tuple[str, str] = ("byte_bpe_50k.json", "piece_bpe_32k.model")) -> TokenizerFiles:
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, names[1]), "rb") as f:
            return cls(load_vocabulary(os.path.join(folder, names[0])), f.read())

    @property
    def sizes(self) -> Sizes:
        return Sizes(max(self.vocabulary.tokens) + 1, sentencepiece.SentencePieceProcessor(model_proto=self.model).get_piece_size())


class TokenizerPair:
    """Byte-level BPE (A) and a sentence-piece model with byte fallback (B); both see the text after one space."""

    def __init__(self, files: TokenizerFiles):
        vocabulary = files.vocabulary
        self.a = {i: t for i, t in vocabulary.tokens.items() if i not in vocabulary.special.values()}
        self.encoder = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, special_tokens={},
                                         mergeable_ranks={t: i for i, t in self.a.items()})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.model)
        self.b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("\u2581", " ").encode()
                  for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.a_bytes = np.zeros(max(self.a) + 1, dtype=np.int64)
        self.a_bytes[list(self.a)] = [len(t) for t in self.a.values()]
        self.b_bytes = np.array([len(t) for t in self.b])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and end offsets of both sides' tokens; none if either side does not spell out the text."""
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            plain = (" " + text).encode()
            a = self.encoder.encode_ordinary(" " + text) if text else []
            if not text or b"".join(map(self.a.__getitem__, a)) != plain or b"".join(map(self.b.__getitem__, b)) != plain:
                yield NONE, NONE
            else:
                a, b = np.array(a), np.array(b)
                yield np.stack([a, np.cumsum(self.a_bytes[a])]), np.stack([b, np.cumsum(self.b_bytes[b])])


@dataclass
class Fragment:
    """Tokens of a byte range: ``head`` belongs to a group begun before it, ``tail`` to one that ends after it.

    Without an offset inside the range where both sides end (``cut`` is false), all tokens are in the head.
    """

    head: tuple[np.ndarray, np.ndarray] = (NONE, NONE)
    tail: tuple[np.ndarray, np.ndarray] = (NONE, NONE)
    cut: bool = False
    groups: bytes = b""
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.uint64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.uint32))


def finished(sizes: Sizes, a: np.ndarray, b: np.ndarray) -> Fragment:
    """The groups of tokens that start and end at offsets shared by both sides."""
    if not a.shape[1]:
        return Fragment(cut=True)
    (a, a_ends), (b, b_ends) = a, b
    ends = np.union1d(a_ends, b_ends)  # every stretch between two ends lies in one token of each side: one link
    a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    pairs, times = np.unique((a[a_at] * sizes.b + b[b_at]).astype(sizes.pair_type), return_counts=True)
    both = (a_ends[a_at] == ends) & (b_ends[b_at] == ends)
    a_last, b_last = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    a_last[a_at[both]], b_last[b_at[both]] = 1, 1
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    order = np.empty(len(a) + len(b), dtype=np.int64)
    order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 3 * a + a_last
    order[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 3 * b + 2 * b_last
    return Fragment(cut=True, groups=b"".join(map(written_ids(sizes).__getitem__, order.tolist())), n_groups=int(both.sum()),
                    pairs=pairs, times=times.astype(np.uint32))


def fragment(sizes: Sizes, a: np.ndarray, b: np.ndarray, starts_text: bool) -> Fragment:
    """The fragment of a byte range, given its tokens; a text's start is an offset where both sides end."""
    shared = np.intersect1d(a[1], b[1], assume_unique=True)
    if starts_text:
        shared = np.r_[0, shared]
    if not len(shared):
        return Fragment(head=(a, b))
    sides = [np.split(side, np.searchsorted(side[1], [shared[0], shared[-1]], "right"), axis=1) for side in (a, b)]
    (a_head, a_body, a_tail), (b_head, b_body, b_tail) = sides
    body = finished(sizes, a_body, b_body)
    body.head, body.tail = (a_head, b_head), (a_tail, b_tail)
    return body


def composed(sizes: Sizes, x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. Associative; an empty fragment changes nothing."""
    def joined(left, right):
        return tuple(np.concatenate(sides, axis=1) for sides in zip(left, right))

    if not x.cut:
        return Fragment(joined(x.head, y.head), y.tail, y.cut, y.groups, y.n_groups, y.pairs, y.times)
    if not y.cut:
        return Fragment(x.head, joined(x.tail, y.head), True, x.groups, x.n_groups, x.pairs, x.times)
    parts = [x, finished(sizes, *joined(x.tail, y.head)), y]
    parts = [p for p in parts if len(p.pairs)] or [x]
    pairs, at = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(at, np.concatenate([p.times for p in parts]), len(pairs)).astype(np.uint32)
    return Fragment(x.head, y.tail, True, b"".join(p.groups for p in parts), sum(p.n_groups for p in parts), pairs, times)


ALIGNED = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups binary, pairs binary, times binary"
PARTIAL = ALIGNED + ", range bigint, cut boolean, a_head binary, b_head binary, a_tail binary, b_tail binary"


def to_row(row: int, doc_id: int | None, n_a: int, n_b: int, at: int, f: Fragment) -> dict:
    return {"row": row, "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": f.n_groups, "groups": f.groups,
            "pairs": f.pairs.tobytes(), "times": f.times.tobytes(), "range": at, "cut": f.cut,
            "a_head": f.head[0].tobytes(), "b_head": f.head[1].tobytes(), "a_tail": f.tail[0].tobytes(), "b_tail": f.tail[1].tobytes()}


def from_row(sizes: Sizes, r: dict) -> Fragment:
    a_head, b_head, a_tail, b_tail = (np.frombuffer(r[k], np.int64).reshape(2, -1) for k in ("a_head", "b_head", "a_tail", "b_tail"))
    return Fragment((a_head, b_head), (a_tail, b_tail), r["cut"], r["groups"], r["n_groups"],
                    np.frombuffer(r["pairs"], sizes.pair_type), np.frombuffer(r["times"], np.uint32))


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (b.slice(k, rows) for b in batches for k in range(0, b.num_rows, rows))


def arrow_type(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def align(docs: DataFrame, folder: str | None = None, range_bytes: int = RANGE_BYTES, batch: int = 64) -> DataFrame:
    """Aligned tokens of every row's whole text: row, doc_id, n_a, n_b, n_groups, groups, pairs and times.

    ``groups`` writes each group as the ids of tokenizer A, a bar and those of B,
    with a semicolon after each group. ``pairs`` holds the distinct linked pairs (tokens
    whose bytes overlap) as packed numbers, ``times`` how often each is linked.

    Texts of more than ``range_bytes`` bytes are cut into ranges, whose fragments are
    composed over rounds of tasks. Null and empty texts, and those that a tokenizer
    alters, have no tokens. Repeated rows each get a row; other columns are left out.
    """
    ship_package(docs.sparkSession)
    files = TokenizerFiles.read(folder)
    sizes, files = files.sizes, docs.sparkSession.sparkContext.broadcast(files)  # two vocabulary files

    def tokenized(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(files.value)
        for b in slices(batches, batch if whole else 1):
            rows, (ids, doc_ids, texts) = [], (c.to_pylist() for c in b.columns)
            for row, doc_id, (x, y) in zip(ids, doc_ids, pair.encode(texts)):
                cuts = [] if whole else np.arange(range_bytes, x[1, -1] if x.size else 0, range_bytes)
                sides = zip(*(np.split(side, np.searchsorted(side[1], cuts, "right"), axis=1) for side in (x, y)))
                rows += [to_row(row, doc_id, x.shape[1], y.shape[1], i, fragment(sizes, *s, i == 0)) for i, s in enumerate(sides)]
            yield pa.RecordBatch.from_pylist(rows, arrow_type(ALIGNED if whole else PARTIAL))

    def composing(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["range"])
        total = from_row(sizes, rows[0])
        for r in rows[1:]:
            total = composed(sizes, total, from_row(sizes, r))
        first = rows[0]
        out = to_row(first["row"], first["doc_id"], first["n_a"], first["n_b"], first["range"] // COMPOSED_AT_ONCE, total)
        return pa.Table.from_pylist([out], arrow_type(PARTIAL))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.octet_length("text") < range_bytes).mapInArrow(lambda b: tokenized(b, True), ALIGNED)
    longest = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
    if longest < range_bytes:
        return short
    parts = texts.where(F.octet_length("text") >= range_bytes).mapInArrow(lambda b: tokenized(b, False), PARTIAL)
    ranges = longest // range_bytes + 1
    while ranges > 1:
        parts = parts.groupBy("row", F.floor(F.col("range") / COMPOSED_AT_ONCE)).applyInArrow(composing, PARTIAL)
        ranges = -(-ranges // COMPOSED_AT_ONCE)
    return short.unionByName(parts.select(short.columns))


def pair_documents(aligned: DataFrame, folder: str | None = None) -> DataFrame:
    """(pair, a, n, best): in how many rows each pair is linked, and whether no pair of its A token is in more."""
    sizes = TokenizerFiles.read(folder).sizes
    kind = sizes.pair_type

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.empty(0, dtype=kind), np.empty(0, dtype=np.int64)

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

        for b in slices(batches, 2000):
            found = np.frombuffer(b"".join(b.column(0).to_pylist()), kind)
            pairs, at = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, np.ones(len(found))]), len(pairs)).astype(np.int64)
            if len(pairs) > 4 * FREQUENT_PAIRS:
                yield flushed()
                pairs, n = pairs[:0], n[:0]
        yield flushed()

    counts = write_table(aligned.select("pairs").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
                                .withColumn("a", F.floor(F.col("pair") / sizes.b)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # a row for each token of A at most
    return counts.join(F.broadcast(most), "a").select("pair", "a", "n", (F.col("n") == F.col("most")).alias("best"))


def commonness(aligned: DataFrame, folder: str | None = None, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """(row, n_links, n_best, count_sum) of each row of a stored result of ``align``.

    count_sum adds up, over a row's links, in how many rows their pair is linked;
    n_best counts the links whose pair is its A token's most common one. Tasks get
    the ``frequent`` most common pairs as an array; all other pairs are joined.
    """
    kind, spark = TokenizerFiles.read(folder).sizes.pair_type, aligned.sparkSession
    counts = write_table(pair_documents(aligned, folder), "pair-documents")
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([np.r_[top[c].to_numpy(), 0] for c in ("pair", "n", "best")])
    size = top.num_rows

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for b in slices(batches, 500):
            rows, packed, times = (b.column(i).to_pylist() for i in range(3))
            lengths = np.array([len(t) // 4 for t in times])
            found, times = np.frombuffer(b"".join(packed), kind).astype(np.int64), np.frombuffer(b"".join(times), np.uint32).astype(np.int64)
            of = np.repeat(np.arange(len(rows)), lengths)
            at = np.searchsorted(pair[:size], found)
            hit = (at < size) & (pair[at] == found)

            def total(x: np.ndarray) -> pa.Array:
                sums = np.r_[0, np.cumsum(x)]
                ends = np.cumsum(lengths)
                return pa.array(sums[ends] - sums[ends - lengths])

            miss = ~hit
            starts = np.r_[0, np.cumsum(np.bincount(of[miss], minlength=len(rows)))].astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(starts), pa.array(x[miss])) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([b.column(0), total(times), total(np.where(hit, times * best[at], 0)),
                                              total(np.where(hit, times * n[at], 0)), *rest],
                                             ["row", "n_links", "n_best", "count_sum", "rest", "rest_times"])

    sums = write_table(aligned.select("row", "pairs", "times").mapInArrow(
        looked_up, "row bigint, n_links bigint, n_best bigint, count_sum bigint, rest array<bigint>, rest_times array<bigint>"), "link-sums")
    rare = sums.where(F.size("rest") > 0).select("row", F.inline(F.arrays_zip(F.col("rest").alias("pair"), F.col("rest_times").alias("times"))))
    rare = rare.join(counts, "pair").select("row", F.lit(0).alias("n_links"), (F.col("times") * F.col("best").cast("int")).alias("n_best"),
                                            (F.col("times") * F.col("n")).alias("count_sum"))
    return sums.drop("rest", "rest_times").unionByName(rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a digest of the groups."""
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2(F.expr("left(cast(groups AS string), octet_length(groups) - 1)"), 256))
    aligned = align(read_table(spark, root, "documents")).withColumn("groups_sha256", digest).drop("groups")
    aligned = write_table(aligned, "aligned-tokens")
    return aligned.drop("pairs", "times").join(commonness(aligned), "row") \
                  .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
