"""Byte-pair encoding of whole texts with a segment tree over adjacent pair ranks, and decoding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.storage import read_table
from tickline.llm.vocabulary import SPLIT_PATTERN, Vocabulary, load_vocabulary
from tickline.session import ship_package

NO_PAIR = np.iinfo(np.int64).max


class BytePairEncoder:
    """Encodes texts to token ids; remembers the ids of up to ``cache_words`` pre-tokens."""

    def __init__(self, vocabulary: Vocabulary, cache_words: int = 300_000):
        merges = np.array(vocabulary.merges, dtype=np.int64).reshape(-1, 3)
        self.size = max(vocabulary.tokens) + 1
        keys = merges[:, 0] * self.size + merges[:, 1]
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.rank_of], merges[:, 2]
        self.byte_id = np.zeros(256, dtype=np.int64)
        for i, token in vocabulary.tokens.items():
            if len(token) == 1:
                self.byte_id[token[0]] = i
        self.special = vocabulary.special
        self.find_words = regex.compile(SPLIT_PATTERN).findall
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.cache) > self.cache_words:
            self.cache.clear()
        known, words = self.cache, [self._words(t) for t in texts]
        unseen = [w for w in set().union(*words) if w not in known]
        known.update(zip(unseen, self._merge_words([w.encode() for w in unseen])))
        known.update({s: np.uint32(i).tobytes() for s, i in self.special.items()})
        return [b"".join(map(known.__getitem__, ws)) for ws in words]

    def _words(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return self.find_words(text)
        parts = self.find_special.split(text)
        return [w for p in parts for w in ([p] if p in self.special else self.find_words(p))]

    def _merge_words(self, words: list[bytes]) -> list[bytes]:
        """Words of like length are merged together, as rows of one array."""
        out: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_width.setdefault(max(4, 1 << (len(w) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            rows = max(1, (1 << 18) // width)
            for k in range(0, len(members), rows):
                part = members[k:k + rows]
                for i, ids in zip(part, self._merge_rows([words[i] for i in part], width)):
                    out[i] = ids
        return out

    def _pair_value(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """rank * width + place, so that the least value is the leftmost pair of lowest rank."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.rank_of[at] * width + place, NO_PAIR)

    def _merge_rows(self, words: list[bytes], width: int) -> Iterable[bytes]:
        n, places = len(words), np.arange(width)
        lengths = np.array([len(w) for w in words])
        alive = places < lengths[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int64)  # the last column stands for "no neighbour"
        ids[:, :width][alive] = self.byte_id[np.frombuffer(b"".join(words), dtype=np.uint8)]
        following = np.minimum(np.tile(places + 1, (n, 1)), lengths[:, None])
        following[following == lengths[:, None]] = width
        before = np.tile(np.arange(-1, width), (n, 1))

        # Leaf width + i holds the value of the pair that starts at place i; every inner node the least of its two.
        tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int64)
        if len(self.keys):
            tree[:, width:] = self._pair_value(ids[:, :width], np.take_along_axis(ids, following, 1), places, width)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2

        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = following[row, at]
            after = following[row, gone]
            ids[row, at] = merged = self.merged[rank]
            alive[row, gone] = False
            following[row, at], before[row, after] = after, at
            left = before[row, at]
            first = left < 0
            tree[row, width + gone] = NO_PAIR
            tree[row, width + at] = self._pair_value(merged, ids[row, after], at, width)
            left = np.where(first, at, left)
            tree[row, width + left] = np.where(first, tree[row, width + at],
                                               self._pair_value(ids[row, left], merged, left, width))
            nodes, rows = np.concatenate([gone, at, left]) + width, np.concatenate([row, row, row])
            while nodes[0] > 1:
                nodes = nodes >> 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            row = row[tree[row, 1] != NO_PAIR]

        flat, ends = ids[:, :width][alive].astype("<u4").tobytes(), 4 * np.cumsum(alive.sum(1))
        return (flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))


def encode(docs: DataFrame, tokenizer_path: str | None = None, batch: int = 256) -> DataFrame:
    """(doc_id, ids): token ids of every whole text, as little-endian unsigned 32-bit integers.

    Texts are cut into pre-tokens, and each pre-token's bytes are merged by
    taking the root of a segment tree over the ranks of its adjacent pairs until
    no pair can be merged. A null text counts as empty; an empty text has no
    ids. Repeated rows are each returned; other columns are left out.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_path))  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(vocabulary.value)
        for b in batches:
            for k in range(0, b.num_rows, batch):
                part = b.slice(k, batch)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(encoder.encode(part.column(1).to_pylist()), pa.binary())], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str | None = None, batch: int = 256) -> DataFrame:
    """(doc_id, ids, text): the text of each row's ids; bytes that are not valid UTF-8 become replacement characters."""
    ship_package(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.value.tokens.__getitem__
        for b in batches:
            for k in range(0, b.num_rows, batch):
                part = b.slice(k, batch)
                texts = [b"".join(map(token, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")
                         for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    decoded = decode(encode(read_table(spark, root, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
