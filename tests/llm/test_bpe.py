"""Encoding equals the tokenizers library; decoding gives the text back."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import data_root
from tests.llm.rows import ODD_TEXTS, odd_documents
from tickline.llm import bpe
from tickline.llm.vocabulary import Vocabulary, default_path, load_vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_path())


def test_random_strings_equal_the_library(library):
    rng = random.Random(3)
    alphabet = "aabcdeehtr  \n'.,019éßЖ中　\x1c\x85​"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(2000)]
    texts += ["".join(chr(c) for c in range(k, k + 256) if not 0xD800 <= c < 0xE000) for k in range(0, 0x3000, 256)]
    encoder = bpe.BytePairEncoder(load_vocabulary(), cache_words=500)
    for k in range(0, len(texts), 100):
        got = encoder.encode(texts[k:k + 100])
        for text, ids in zip(texts[k:k + 100], got):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_leftmost_pair_of_lowest_rank_is_merged_first():
    tokens = {i: bytes([i]) for i in range(256)} | {256: b"aa", 257: b"aaa", 258: b"ab"}
    encoder = bpe.BytePairEncoder(Vocabulary(tokens, [(97, 97, 256), (256, 97, 257), (97, 98, 258)], {}))
    assert np.frombuffer(encoder.encode(["aaaab"])[0], "<u4").tolist() == [256, 256, 98]
    assert np.frombuffer(encoder.encode(["aaab"])[0], "<u4").tolist() == [257, 98]


def test_odd_rows(spark, library):
    docs = odd_documents(spark)
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] not in (7, None)}
    for i, text in enumerate(ODD_TEXTS):
        if i != 7:
            assert np.frombuffer(by_id[i]["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
            assert by_id[i]["text"] == (text or "")
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_digests_of_the_landed_documents(spark, library):
    root = data_root("sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = bpe.token_digests(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
