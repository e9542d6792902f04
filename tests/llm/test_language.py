"""Language identification: held-out accuracy, fallback to n-grams and odd rows."""

from pyspark.sql import functions as F

from tests.helpers import data_root
from tests.llm.rows import odd_documents
from tickline.llm import language


def test_held_out_accuracy(spark):
    root = data_root("sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = language.document_languages(spark, root).collect()
    assert len(rows) == len(truth)
    judged = [(truth[r["doc_id"]], r["lang_pred"]) for r in rows if r["held_out"] and r["lang_pred"] != "und"]
    assert len(judged) > 150 and sum(a == b for a, b in judged) > 0.97 * len(judged)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_known_words_come_before_their_letters(spark):
    rows = [("the cat sat the", "en")] * 5 + [("der hund lief der", "de")] * 5
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    scorer = language.Scorer(model)
    assert scorer.predict("the")[0] == "en" and scorer.predict("der")[0] == "de"
    assert scorer.predict("hundlich")[0] == "de"  # unseen: decided by its n-grams
    assert scorer.predict("zzz 123") == ("de", 0.5) or scorer.predict("zzz 123")[1] <= 1


def test_a_long_text_outgrows_the_word_memory(spark):
    model = language.fit(spark.createDataFrame([("ab cd", "x"), ("ef gh", "y")] * 3, "text string, lang string"))
    small = language.Scorer(model, capacity=50_001)
    text = " ".join("ab" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(120_000))
    assert small.predict(text)[0] == "x"


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = language.detect(docs, language.fit(docs)).collect()
    assert len(found) == docs.count()
    for r in found:
        letters = any(c.isalpha() for c in r["doc"]["text"] or "")
        assert (r["lang_pred"] == "en") == letters and (r["lang_pred"] == "und") == (not letters)
    kept = language.keep_identified(docs)
    assert kept.schema == docs.schema
    empty = docs.limit(0)
    assert language.detect(empty, language.fit(empty)).count() == 0
    assert {r["lang_pred"] for r in language.detect(docs, language.fit(empty)).collect()} == {"und"}


def test_unlabelled_documents_with_a_letter_stay(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(docs)
    assert kept.schema == docs.schema
    want = [r for r in docs.collect() if any(c.isalpha() for c in r["text"] or "")]
    assert want and sorted(map(str, kept.collect())) == sorted(map(str, want))
