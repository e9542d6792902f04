import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickline.llm import alignment
from tickline.llm.vocabulary import printable_bytes

from .rows import odd_documents


def expected(rows):
    """Per document: counts, the groups and the links, token by token."""
    folder, byte_of = os.environ["TOKENIZER_DIR"], printable_bytes()
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def piece_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    found, documents = [], Counter()
    for doc_id, text in rows:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes, b_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in a], [piece_bytes(i) for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = ([0, *np.cumsum([len(t) for t in side]).tolist()] if side else [0] for side in (a_bytes, b_bytes))
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if a_ends[i] < b_ends[j + 1] and b_ends[j] < a_ends[i + 1]]
        cuts, groups = sorted(set(a_ends) & set(b_ends)), []
        for low, high in zip(cuts, cuts[1:]):
            sides = ([str(t) for t, end in zip(ids, ends[1:]) if low < end <= high] for ids, ends in ((a, a_ends), (b, b_ends)))
            groups.append("|".join(",".join(s) for s in sides))
        documents.update(set(links))
        found.append((doc_id, len(a), len(b), groups, links))
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return sorted([(doc_id, n_a, n_b, len(groups), len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, n_a, n_b, groups, links in found], key=str)


TEXTS = [None, "", " ", "  two  spaces ", "naïve über 你好 \U0001f600", "<|endoftext|> and <s> are plain text", "a▁b is altered",
         "The licence, the licence and the tokenizer.", "tab\tand\r\nline ends\n\n", "é\x00\x07", "x" * 300, "internationalisation " * 12]


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark, TEXTS)


@pytest.mark.parametrize("range_bytes,frequent", [(1 << 16, 1_000_000), (100, 40), (7, 0)])
def test_equals_brute_force_for_any_ranges(spark, docs, range_bytes, frequent):
    """Texts in one piece or in many ranges, and common or rare pairs, give the same result."""
    aligned = alignment.write_table(alignment.align(docs, range_bytes=range_bytes), "aligned")
    sums = {r.row: r for r in alignment.commonness(aligned, frequent=frequent).collect()}
    got = sorted([(r.doc_id, r.n_a, r.n_b, r.n_groups, sums[r.row].n_links, sums[r.row].n_best, sums[r.row].count_sum,
                   hashlib.sha256(r.groups[:-1]).hexdigest() if r.groups else "") for r in aligned.collect()], key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_composition_is_associative():
    files = alignment.TokenizerFiles.read(None)
    (a, b), = alignment.TokenizerPair(files).encode(["Unbelievable tokenizations, counterintuitively realigned: naïve über 你好."])
    cuts = [3, 9, 20, 21, 40]
    parts = list(zip(*(np.split(side, np.searchsorted(side[1], cuts, "right"), axis=1) for side in (a, b))))
    parts = [alignment.fragment(files.sizes, *p, i == 0) for i, p in enumerate(parts)]

    def folded(i, j, split):
        if j - i == 1:
            return parts[i]
        k = split(i, j)
        return alignment.composed(files.sizes, folded(i, k, split), folded(k, j, split))

    whole = alignment.fragment(files.sizes, a, b, True)
    for split in (lambda i, j: i + 1, lambda i, j: j - 1, lambda i, j: (i + j) // 2):
        f = folded(0, len(parts), split)
        assert f.groups == whole.groups and f.n_groups == whole.n_groups
        assert f.pairs.tolist() == whole.pairs.tolist() and f.times.tolist() == whole.times.tolist()


def test_empty_table(spark, docs):
    aligned = alignment.write_table(alignment.align(docs.limit(0)), "aligned")
    assert aligned.count() == 0 and alignment.commonness(aligned).count() == 0
