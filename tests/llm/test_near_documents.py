"""Near-duplicate groups against all pairs, and the alignment against a plain count."""

import random

from tests.llm.rows import odd_documents
from tickline.llm import near_documents


def made_up_text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def edited(rng, text, share):
    words = text.split()
    for _ in range(round(share * len(words))):
        words[rng.randrange(len(words))] = "".join(rng.choices("xyz", k=6))
    return " ".join(words)


def brute_force_groups(texts):
    group, texts = list(range(len(texts))), [near_documents.shingles(t, near_documents.WordHashes()) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_documents.similar(texts[i], texts[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    bases = [made_up_text(rng, rng.randint(40, 300)) for _ in range(12)]
    texts = bases + [edited(rng, rng.choice(bases), rng.choice([0, 0.01, 0.02])) for _ in range(60)] \
        + [edited(rng, b, 0.3) for b in bases]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_documents.groups(docs).collect()}
    want = brute_force_groups(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert len(set(want)) > 20


def test_varied_copies_of_one_text_equal_all_pairs(spark):
    rng = random.Random(6)
    base = made_up_text(rng, 250)
    texts = [edited(rng, base, rng.choice([0.01, 0.02, 0.03, 0.05, 0.1])) for _ in range(160)]
    texts += [edited(rng, t, 0.01) for t in texts[-40:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_documents.groups(docs).collect()}
    want = brute_force_groups(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert 20 < len(set(want)) < 150


def test_short_texts_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for n in range(8, 36):
        for _ in range(3):
            words = made_up_text(rng, n).split()
            texts += [" ".join(w) for w in (words, ["first", *words], [*words, "last"], words[:-2], [*words[:4], "other", *words[5:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_documents.groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force_groups(texts)
    assert got[1] == got[2] == got[0] == 0  # 4 of 5 shingles shared


def test_similar_short_texts_share_a_key():
    rng = random.Random(4)
    pairs = 0
    for _ in range(20_000):
        words = made_up_text(rng, rng.randint(1, 28)).split()
        other = words[rng.randint(0, 3):len(words) - rng.randint(0, 3)] + made_up_text(rng, rng.randint(0, 3)).split()
        a, b = (near_documents.shingles(" ".join(w), near_documents.WordHashes()) for w in (words, other))
        if len(a) and len(b) and max(len(a), len(b)) <= near_documents.SHORT and near_documents.similar(a, b):
            pairs += 1
            assert set(near_documents.sketches(a)) & set(near_documents.sketches(b))
    assert pairs > 1000


def test_alignment_counts_shared_shingles():
    def shared(a, b, band):
        grams = [near_documents.shingles(" ".join(map(str, t)), near_documents.WordHashes()) for t in (a, b)]
        return near_documents.shared_in_order(*grams, band)

    a = list(range(50))
    assert shared(a, a, 0) == 46
    assert shared(a, a[:20] + a[21:], 3) == 16 + 25
    assert shared(a, a[:10] + [99, 98] + a[10:], 3) == 6 + 36
    assert shared(a, a[::-1], 5) == 0
    assert shared(a, a[25:] + a[:25], 50) == 21
    assert shared([1] * 20, [1] * 15, 5) == 11


def test_texts_exactly_at_the_threshold_are_similar():
    hashes = near_documents.WordHashes()
    for shared in range(4, 400, 4):
        words = [str(i) for i in range(shared * 5 // 4 + 4)]
        whole, start, end = (near_documents.shingles(" ".join(w), hashes) for w in (words, words[:shared + 4], words[-shared - 4:]))
        assert near_documents.similar(whole, start) and near_documents.similar(end, whole), shared
        assert not near_documents.similar(whole, start[:-1]), shared


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = {r["doc_id"]: r["group_id"] for r in near_documents.groups(docs).collect()}
    assert got[0] == got[1] == 0 and got[5] == 5 and len(got) == docs.select("doc_id").distinct().count() - 1
    kept = near_documents.keep_one_of_each_group(docs)
    assert kept.schema == docs.schema
    assert near_documents.groups(docs.limit(0)).count() == 0
