"""The toxicity chain on the landed labels and on odd rows."""

from pyspark.sql import functions as F

from tests.helpers import data_root
from tests.llm.rows import odd_documents
from tickline.llm import toxicity


def test_accuracy_on_documents_left_out_of_training(spark):
    root = data_root("sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.chain_labels(labels)
    test = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    models = toxicity.fit(docs, chain.where(~test))
    scored = toxicity.score(docs, models).select("doc.doc_id", "p_low_quality", "p_toxic")
    rows = scored.join(chain.where(test), "doc_id").collect()
    toxic = [r["p_toxic"] >= toxicity.THRESHOLD for r in rows if r["toxic"] == 1]
    clean = [r["p_toxic"] >= toxicity.THRESHOLD for r in rows if r["toxic"] == 0]
    assert len(toxic) > 60 and sum(toxic) > 0.85 * len(toxic)
    assert sum(clean) < 0.01 * len(clean)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2, i % 3 == 0) for i in range(12)] + [(3, None, None)],
                                   "doc_id long, low_quality int, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(scored) == docs.count() and all(0 <= r["p_toxic"] <= 1 for r in scored)
    untrained = toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()
    assert {r["p_toxic"] for r in untrained} == {0.0}
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, labels)).count() == 0
