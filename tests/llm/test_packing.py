"""Packed sequences hold every token once, without gaps, and neighbours are alike."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.helpers import data_root
from tests.llm.rows import odd_documents
from tickline.llm import packing
from tickline.llm.vocabulary import default_path


def check_sequences(pieces, length):
    sequences = defaultdict(list)
    for p in pieces:
        assert p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for k, parts in sequences.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == length or k == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


def test_hilbert_index_visits_every_cell_in_unit_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = packing.hilbert_index(grid, 3)
    assert sorted(order) == list(range(512))
    path = grid[np.argsort(order)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_pieces_rebuild_the_landed_documents(spark):
    root, tokenizer = data_root("sf0.001"), Tokenizer.from_file(default_path())
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = packing.pack(docs, length=256).collect()
    check_sequences(pieces, 256)
    rebuilt = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(rebuilt[p["doc_id"]])
        rebuilt[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    for r in docs.collect():
        assert rebuilt[r["doc_id"]] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    pieces = packing.pack(docs, length=16).collect()
    check_sequences(pieces, 16)
    assert sum(p["start"] == 0 for p in pieces) == docs.count()
    assert packing.pack(docs.limit(0)).count() == 0


def test_neighbours_on_the_curve_share_sequences(spark):
    """However many rows are alike, each range of the curve is worked on alone and the order is gapless."""
    docs = spark.createDataFrame([(i, "copy of a text" if i % 3 else f"text number {i}") for i in range(3000)], "doc_id long, text string")
    tokens = packing.write_table(packing.tokenize(docs), "tokens")
    rows = sorted((r["first"], r["curve"], r["n_tokens"]) for r in packing.first_tokens(tokens).join(tokens, "row").collect())
    assert [first for first, _, _ in rows] == [0, *np.cumsum([n for _, _, n in rows])[:-1]]
    assert [curve for _, curve, _ in rows] == sorted(curve for _, curve, _ in rows)


def test_documents_of_one_language_are_neighbours():
    english, german = np.arange(100, 200), np.arange(900, 1000)
    rng = np.random.default_rng(1)
    docs = [rng.choice(english if i % 2 else german, 300) for i in range(200)]
    order = np.argsort(packing.curve_positions(docs))
    changes = np.count_nonzero(np.diff(order % 2))
    assert changes < 60  # about 100 in a random order
