"""Resumable ingest and late-row upserts on a published bars dataset."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tickline import schema
from tickline.operators import clean
from tickline.plans import maintenance
from tickline.sources import sinks

T0 = dt.datetime(2026, 3, 2, 9, 30)


def raw_rows(spark, symbols, minutes=5, landed=T0 + dt.timedelta(hours=1), close=1.0):
    rows = [(f"{s}.csv", T0 + dt.timedelta(minutes=i), 1.0, 2.0, 0.5, close, 10.0, landed)
            for s in symbols for i in range(minutes)]
    return spark.createDataFrame(rows, schema.MINUTE_BARS)


def files_of(path):
    out = {}
    for folder, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(folder, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_resume_writes_only_missing_symbols_and_then_nothing(spark, tmp_path):
    out = str(tmp_path)
    rows = raw_rows(spark, ["AAA", "BBB", "CCC", "DDD"])
    manifest = spark.createDataFrame([(i, f"{s}.csv") for i, s in enumerate(["AAA", "BBB", "CCC", "DDD", "EMPTY"])], schema.MANIFEST)
    bars = clean.clean_bars(rows)
    done = bars.where(F.col("symbol").isin("AAA", "BBB"))
    sinks.publish_table(done, out, "bars")
    maintenance.record_completed(spark, out, done.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")), "stopped")
    sinks.publish_table(bars.where((F.col("symbol") == "CCC") & (F.minute("time") < 32)), out, "bars")  # half-written
    kept = {p: t for p, t in files_of(os.path.join(out, "bars")).items() if "symbol=AAA" in p or "symbol=BBB" in p}
    result = maintenance.resume_bar_ingest(spark, rows, manifest, out, symbols_per_round=1)
    assert sorted((r["symbol"], r["n"]) for r in result.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).collect()) == \
        [("AAA", 5), ("BBB", 5), ("CCC", 5), ("DDD", 5)]
    after = files_of(os.path.join(out, "bars"))
    assert all(after.get(p) == t for p, t in kept.items())
    everything = files_of(out)
    maintenance.resume_bar_ingest(spark, rows, manifest, out)  # also listed files without rows are done
    assert files_of(out) == everything


def test_late_batch_merges_once(spark, tmp_path):
    out = str(tmp_path)
    early = raw_rows(spark, ["AAA", "BBB"], minutes=3)
    sinks.publish_table(clean.clean_bars(early, with_ingested=True), out, "bars")
    late = raw_rows(spark, ["AAA"], minutes=4, landed=T0 + dt.timedelta(days=1), close=2.0)
    result = maintenance.upsert_late_bars(spark, out, late)
    got = {(r["symbol"], r["time"]): r["close"] for r in result.collect()}
    assert len(got) == 7 and got[("AAA", T0)] == 2.0 and got[("BBB", T0)] == 1.0
    before = files_of(os.path.join(out, "bars"))
    maintenance.upsert_late_bars(spark, out, late)
    assert files_of(os.path.join(out, "bars")) == before
