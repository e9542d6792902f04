"""The whole corpus pipeline over small tables with odd rows."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tickline.llm import language
from tickline.llm.vocabulary import default_path

WORDS = {"en": "the of and river stone light walking under window garden morning paper silver yellow quiet table answer music little thunder".split(),
         "de": "der die und fluss stein licht gehend unter fenster garten morgen papier silber gelb ruhig tisch antwort musik klein donner".split()}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text(rng, lang, n=80):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def made_up_documents():
    """Prose in two languages, copies, a near copy, a toxic word, noise, and null and empty rows."""
    rng = random.Random(4)
    prose = [text(rng, lang) for lang in ("en", "de") for _ in range(20)]
    near = prose[0].split()
    near[40] = "changed"
    noise = " ".join("".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(7)) for _ in range(60))
    toxic = [text(rng, "en") + " vileword vileword" for _ in range(12)]
    rows = [(i, t, "en" if i < 20 else "de") for i, t in enumerate(prose)] + [(100, prose[3], "en"), (101, " ".join(near), "en"), (102, noise, None)]
    rows += [(200 + i, t, "en") for i, t in enumerate(toxic)] + [(300, None, None), (301, "", "en"), (302, "12 34", None), (303, None, "de")]
    labels = [(i, i % 2, 0) for i in range(40)] + [(200 + i, i % 2, 1) for i in range(12)] + [(900, None, None)]
    return [(i, t, lang, "src", len(t or "")) for i, t, lang in rows], labels


def written(spark, folder, rows, labels):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_clean_documents_and_pack_them_whole(spark, tmp_path):
    rows, labels = made_up_documents()
    pieces = corpus_pipeline.run(spark, written(spark, tmp_path, rows, labels)).collect()
    kept = {p["doc_id"] for p in pieces}
    assert kept == set(range(40))
    ids, tokenizer = defaultdict(list), Tokenizer.from_file(default_path())
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    for i, t, *_ in rows[:40]:
        assert ids[i] == [*tokenizer.encode(t, add_special_tokens=False).ids, 0]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [])).count() == 0


def test_strange_texts_go_and_held_out_ones_stay(spark):
    """Texts that the model never saw are kept if they are in a language it learned."""
    rows, _ = made_up_documents()
    rng = random.Random(9)
    unseen = [(500 + i, text(rng, "en", 30), None, None, None) for i in range(20)] + [(600, "привет мир это просто текст", None, None, None)]
    kept = {r["doc_id"] for r in language.keep_identified(spark.createDataFrame(rows + unseen, COLUMNS)).collect()}
    assert {500 + i for i in range(20)} <= kept and not kept & {102, 300, 301, 302, 303, 600}
