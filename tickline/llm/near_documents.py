"""Groups of near-duplicate documents by order-preserving MinHash and banded alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickline.llm.storage import read_table, write_table
from tickline.operators.graph import connected_components
from tickline.session import ship_package

WORDS = re.compile(r"\w+")
SHINGLE = 5
SHARED, OF = 4, 5  # the least similarity, as a fraction of whole numbers so that texts exactly at it count
SKETCHES, SAMPLED = 32, 6
SHORT, SHORT_SAMPLED = 24, 3
LEADERS = 4


class WordHashes(dict):
    """64-bit hash of each word, kept for up to ``capacity`` words."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's word shingles, in order; a shingle's repeats are told apart by their count.

    A text shorter than a shingle is one shingle; one without words has none.
    """
    found = WORDS.findall(text.lower())
    words = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    if len(hashes) > 500_000:
        hashes.clear()
    n = max(1, len(words) - SHINGLE + 1) if len(words) else 0
    grams = np.zeros(n, dtype=np.uint64)
    for j in range(min(SHINGLE, len(words))):
        grams = mixed(grams + words[j:j + n])
    order = np.argsort(grams, kind="stable")
    same = np.r_[False, grams[order][1:] == grams[order][:-1]][:n]
    if same.any():
        runs = np.arange(n) - np.maximum.accumulate(np.where(same, 0, np.arange(n)))
        grams[order] = mixed(grams[order] + runs.astype(np.uint64))
    return grams


def sketches(grams: np.ndarray) -> list[int]:
    """Keys of a text given as shingles; texts of like wording in like order share keys.

    Each key takes the ``SAMPLED`` shingles that a hash function ranks lowest and
    hashes them in text order. In texts of few shingles one change can touch all
    such keys, so texts of up to ``SHORT`` shingles have the keys of ``short_keys``,
    and those too short to be similar to a longer text have no others.
    """
    if not len(grams):
        return []
    short = short_keys(grams) if len(grams) <= SHORT else []
    if len(grams) * OF <= SHORT * SHARED:
        return short
    picked = []
    for k in range(SKETCHES):
        rank = mixed(grams ^ np.uint64(0xD1B54A32D192ED03 * (k + 1) & 0xFFFFFFFFFFFFFFFF))
        lowest = np.sort(np.argpartition(rank, SAMPLED - 1)[:SAMPLED]) if len(grams) > SAMPLED else np.arange(len(grams))
        picked.append(grams[lowest])
    keys = np.arange(SKETCHES, dtype=np.uint64)
    for in_order in np.transpose(picked):
        keys = mixed(keys + in_order)
    return short + keys.astype(np.int64).tolist()


def short_keys(grams: np.ndarray) -> list[int]:
    """Keys of which two similar texts always share one.

    Similar texts share at least 4 of 5 shingles of either. With all shingles in
    one fixed order, the lowest ``SHORT_SAMPLED`` shared ones are therefore among the
    lowest of each text, at most a fifth of its length further up. Every choice of
    ``SHORT_SAMPLED`` of those, hashed in text order, is a key.
    """
    lowest = np.sort(np.argsort(mixed(grams), kind="stable")[:len(grams) // 5 + SHORT_SAMPLED])
    choices = np.array(list(combinations(grams[lowest].tolist(), min(SHORT_SAMPLED, len(lowest)))), np.uint64)
    keys = np.full(len(choices), SKETCHES, np.uint64)
    for in_order in choices.T:
        keys = mixed(keys + in_order)
    return keys.astype(np.int64).tolist()


def shared_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Most shingles that an alignment of two texts matches, none moved by more than ``band`` places.

    Shingles are distinct, so the best alignment is the longest rising run of
    places in b, taken in the order of a.
    """
    order = np.argsort(b)
    at = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    places = at[(b[at] == a) & (np.abs(at - np.arange(len(a))) <= band)]
    if (places[1:] > places[:-1]).all():
        return len(places)
    ends: list[int] = []  # ends[n]: the smallest place at which n + 1 matches can end
    for y in places.tolist():
        if not ends or y > ends[-1]:
            ends.append(y)
        else:
            ends[bisect_left(ends, y)] = y
    return len(ends)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, given as shingles, share in order at least ``SHARED`` of ``OF`` of all their shingles."""
    if not len(a) or not len(b):
        return len(a) == len(b)
    needed = -(-SHARED * (len(a) + len(b)) // (SHARED + OF))  # rounded up
    # A match moves by no more than the shingles that have none, so this band loses nothing.
    return min(len(a), len(b)) >= needed and shared_in_order(a, b, len(a) + len(b) - 2 * needed) >= needed


def sketched(docs: DataFrame) -> DataFrame:
    """(doc, text_hash, keys) of every document; equal texts have equal hashes."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            keys = [sketches(shingles(text.as_py(), hashes)) for text in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(keys, pa.list_(pa.int64()))], ["doc", "text_hash", "keys"])

    return docs.select("doc", "text_hash", "text").mapInArrow(run, "doc bigint, text_hash string, keys array<bigint>")


def shingled(texts: DataFrame) -> DataFrame:
    """(doc, grams) of rows of doc and text: the text's shingles as packed 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            grams = [shingles(text.as_py(), hashes).tobytes() for text in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(grams, pa.binary())], ["doc", "grams"])

    return texts.select("doc", "text").mapInArrow(run, "doc bigint, grams binary")


def verified(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose texts are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ok = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                  for x, y in zip(b.column(2), b.column(3))]
            yield b.select(["src", "dst"]).filter(pa.array(ok, pa.bool_()))

    # Pairs are small but slow to compare: spread them evenly, which also splits the pairs of one leader.
    spread = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src", "dst")
    both = spread.join(grams.select(F.col("doc").alias("src"), F.col("grams").alias("src_grams")), "src") \
                 .join(grams.select(F.col("doc").alias("dst"), F.col("grams").alias("dst_grams")), "dst")
    return both.select("src", "dst", "src_grams", "dst_grams").mapInArrow(run, "src bigint, dst bigint")


def groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id): every document's group of near duplicates, named by its smallest doc_id.

    Documents with one text are in one group. Of different texts, those that share
    a sketch key are candidates. First all texts under a key are aligned with a few
    leaders chosen by hash, which settles most groups in one step however large they are;
    then, under keys whose texts still fall into several groups, texts of the
    smaller groups are aligned with all texts of other groups. A group is closed
    under similarity: members may be linked through others.

    Null counts as an empty text, and texts without words are only grouped if they
    are equal. Rows with a null doc_id are left out; a repeated doc_id counts once,
    with its greatest text.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    named = named.withColumn("text_hash", F.md5("text"))
    keyed = write_table(sketched(named), "sketches").groupBy("doc").agg(F.max(F.struct("text_hash", "keys")).alias("s")).select("doc", "s.*")
    copies = write_table(keyed.groupBy("text_hash").agg(F.min("doc").alias("first"), F.min_by("keys", "doc").alias("keys")), "texts")

    members = copies.select(F.col("first").alias("doc"), F.explode(F.array_distinct("keys")).alias("key"))
    chosen = [F.min_by("doc", F.xxhash64("doc", F.lit(i))) for i in range(LEADERS)]
    leaders = members.groupBy("key").agg(F.array_distinct(F.array(*chosen)).alias("leaders"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = write_table(members.join(leaders, "key").select("key", "doc", "leaders"), "shared-keys")
    wanted = copies.select(F.col("first").alias("doc"), "text_hash").join(shared.select("doc").distinct(), "doc")
    grams = write_table(shingled(named.join(wanted, ["doc", "text_hash"])).dropDuplicates(["doc"]), "candidate-shingles")

    star = shared.select(F.col("doc").alias("src"), F.explode("leaders").alias("dst")).where("src != dst").distinct()
    links = write_table(verified(star, grams), "links")
    labels = components(shared, links)

    placed = shared.join(labels, "doc").select("key", "doc", "component")
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("n"), "component"))
    split = sizes.withColumn("rank", rank).where("rank > 1").select("key", "component")
    small = placed.join(split, ["key", "component"]).select("key", F.col("doc").alias("src"), F.col("component").alias("own"))
    rest = small.join(placed, "key").where(F.col("own") != F.col("component")) \
                .select(F.least("src", "doc").alias("src"), F.greatest("src", "doc").alias("dst")).distinct()
    settled = star.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    more = write_table(verified(rest.join(settled, ["src", "dst"], "left_anti"), grams), "links")
    labels = components(shared, links.unionByName(more))

    found = copies.join(labels.withColumnRenamed("doc", "first"), "first", "left") \
                  .select("text_hash", F.coalesce("component", "first").alias("group_id"))
    return keyed.select("doc", "text_hash").join(found, "text_hash").select(F.col("doc").alias("doc_id"), "group_id")


def components(shared: DataFrame, links: DataFrame) -> DataFrame:
    """(doc, component) of every text that shares a key."""
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    labels = connected_components(linked, links).withColumnRenamed("node", "doc")
    return shared.select("doc").distinct().join(labels, "doc", "left").select("doc", F.coalesce("component", "doc").alias("component"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return groups(read_table(spark, root, "documents")).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, unchanged, without near duplicates of one with a smaller doc_id; rows without an id stay."""
    gone = groups(docs).where("doc_id != group_id").select(F.col("doc_id").alias("_gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_doc"))
    return rows.join(gone, F.col("_doc") == F.col("_gone"), "left_anti").select("row.*")
