"""Packing of documents into fixed-length training sequences along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickline.llm.storage import read_table, write_table
from tickline.llm.vocabulary import SPLIT_PATTERN, load_vocabulary
from tickline.session import ship_package

DIMS, BITS = 4, 8  # a place on the curve takes 4 x 8 bits
FEATURES = 1024


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns and mirrorings of the nested cubes
        low = bit - 1
        for d in range(dims):
            inverted = (x[d] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swap)
            x[d] ^= swap
        bit >>= 1
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        flip = np.where(x[-1] & bit, flip ^ (bit - 1), flip)
        bit >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            out = (out << 1) | ((x[d] >> b) & 1)
    return out


def curve_positions(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert index of documents given as arrays of token ids.

    A document is the unit vector of its hashed token counts, projected on a few
    fixed random directions; each coordinate is then near a standard normal, and
    a fixed squashing spreads it over the cells of the curve's grid.
    """
    directions = np.random.default_rng(7).standard_normal((FEATURES, DIMS))
    counts = np.zeros((len(documents), FEATURES))
    for row, ids in zip(counts, documents):
        hashed = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(22)
        row += np.bincount(hashed, minlength=FEATURES)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    spread = 1 / (1 + np.exp(-1.7 * (counts @ directions)))
    return hilbert_index(np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)


def tokenize(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 0, batch: int = 256) -> DataFrame:
    """(row, doc_id, curve, n_tokens, ids): ids of each text plus the closing id, with its place along the curve.

    Ids are kept as 2-byte integers where the vocabulary allows.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_path))
    width = id_type(max(vocabulary.value.tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        v = vocabulary.value
        ranks = {token: i for i, token in v.tokens.items() if i not in v.special.values()}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=v.special)
        for b in batches:
            for k in range(0, b.num_rows, batch):
                part = b.slice(k, batch)
                ids = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), end_id).astype(width)
                       for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), part.column(0), pa.array(curve_positions(ids)), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in ids], pa.binary())], ["row", "doc_id", "curve", "n_tokens", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    return texts.mapInArrow(run, "row bigint, doc_id bigint, curve bigint, n_tokens bigint, ids binary")


def id_type(largest: int) -> str:
    return "<u2" if largest < 1 << 16 else "<u4"


def first_tokens(tokens: DataFrame) -> DataFrame:
    """(row, first): how many tokens come before each row in curve order.

    Places along the curve are laid out in ranges once. A stored range bounds what a task sorts, and
    the ranges' totals, one row a shuffle partition, say how many tokens come before it.
    """
    ranges = tokens.select("row", "curve", "n_tokens").repartitionByRange("curve", "row").withColumn("part", F.spark_partition_id())
    ranges = write_table(ranges, "curve-order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("curve", "row").rowsBetween(Window.unboundedPreceding, -1))
    return ranges.withColumn("within", F.coalesce(within, F.lit(0))).join(F.broadcast(totals), "part") \
                 .select("row", (F.col("earlier") + F.col("within")).alias("first"))


def pack(docs: DataFrame, tokenizer_path: str | None = None, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut all documents, in curve order, into sequences of ``length`` tokens; one row per piece.

    Returns doc_id, start (the document's tokens before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (the
    piece's place in its sequence). Every sequence is full but the last. The pieces of a sequence
    may lie in several partitions; sort by sequence_id and offset to read them in order.

    A document's place in the order says where its pieces go, so documents are cut
    independently of each other, however many are alike.

    A null or empty text is a document of the closing id alone. Repeated rows
    are each packed. An empty table gives no pieces; other columns are left out.
    """
    tokens = write_table(tokenize(docs, tokenizer_path, end_id), "packing-tokens")
    stored = id_type(max(load_vocabulary(tokenizer_path).tokens))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[tuple] = []
            for doc_id, first, ids in zip(*(c.to_pylist() for c in b.columns)):
                ids = np.frombuffer(ids, dtype=stored).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, len(ids) - start)
                    out.append((doc_id, start, size, ids[start:start + size].tobytes(), len(ids), sequence, offset))
                    start += size
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)

    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{c} {'binary' if c == 'ids' else 'bigint'}" for c in names)
    return tokens.join(first_tokens(tokens), "row").select("doc_id", "first", "ids").mapInArrow(cut, schema)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of each piece's ids."""
    return pack(read_table(spark, root, "documents")) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
