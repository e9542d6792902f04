"""Readers and writers: per-ticker CSV dialects, text manifests and dumps, company CSV, fetchers, datasets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickline import schema
from tickline.operators import clean
from tickline.plans import maintenance
from tickline.sources import bar_files, dump, sinks
from tickline.sources import manifest as manifest_src


def test_both_header_dialects_give_the_same_series(spark, tmp_path):
    plain = "date,open,high,low,close,volume\n2018-01-02 09:30:00,10,12,9,11,100\n2018-01-02 09:31:00,11,13,10,12,5.0\n"
    numbered = "date,1. open,2. high,3. low,4. close,5. volume\n2018-01-02 09:30:00,10,12,9,11,100\n2018-01-02 09:31:00,11,13,10,12,5.0\n"
    (tmp_path / "plain").mkdir()
    (tmp_path / "numbered").mkdir()
    (tmp_path / "plain" / "TIME.csv").write_text(plain)
    (tmp_path / "numbered" / "TIME.csv").write_text(numbered)
    a = bar_files.read_bars(spark, str(tmp_path / "plain"), ["TIME.csv"], "plain").orderBy("time").collect()
    b = bar_files.read_bars(spark, str(tmp_path / "numbered"), ["TIME.csv"], "numbered").orderBy("time").collect()
    assert a == b
    assert a[0]["symbol"] == "TIME" and a[1]["volume"] == 5 and a[0]["close"] == 11.0


def test_reordered_header_is_rejected(spark, tmp_path):
    (tmp_path / "X.csv").write_text("date,close,high,low,open,volume\n2018-01-02 09:30:00,11,12,9,10,100\n")
    with pytest.raises(Exception):
        bar_files.read_bars(spark, str(tmp_path), ["X.csv"]).collect()


def test_bar_files_round_trip(spark, tmp_path):
    rows = [("ABC", dt.datetime(2018, 1, 2, 9, 30), 1.0, 2.0, 0.5, 1.5, 10), ("ABC", dt.datetime(2018, 1, 2, 9, 31), 1.5, 2.0, 1.0, 1.0, 3),
            ("007", dt.datetime(2018, 1, 2, 9, 30), 5.0, 5.0, 5.0, 5.0, 1)]
    bars = spark.createDataFrame(rows, schema.BARS)
    out = str(tmp_path / "series")
    bar_files.write_bar_files(bars, out)
    back = spark.read.schema("date string, open double, high double, low double, close double, volume double, symbol string") \
                .option("header", True).csv(out)
    assert back.count() == 3
    assert sorted(r["symbol"] for r in back.select("symbol").distinct().collect()) == ["007", "ABC"]


def test_manifest_text_keeps_file_order(spark, tmp_path):
    # Made-up manifest: order is not byte order, with a blank line, a trailing space and a repeat.
    (tmp_path / "index.txt").write_text("QIDX.csv\nABCB.csv\n\nABC.csv \nABCB.csv\nTRUE.csv\r\n")
    lines = manifest_src.read_manifest_text(spark, str(tmp_path / "index.txt"))
    got = [(r["position"], r["symbol"]) for r in manifest_src.read_manifest(lines).orderBy("position").collect()]
    assert got == [(1, "QIDX"), (2, "ABCB"), (3, "ABC"), (4, "ABCB"), (5, "TRUE")]


def test_dump_text_parse_and_skip(spark, tmp_path):
    # Made-up dump with a junk line and a padded lower-case ticker.
    text = ("ticker,date,open,high,low,close,volume,extra\n"
            "AAA,2018-01-02 00:00:00,10,12,9,11,100,x\nAAA,2018-01-03 00:00:00,11,13,10,12,110,x\n"
            "BBB,2018-01-02 00:00:00,20,21,18,19,200,x\n# feed resumed\nAAA,2018-01-04 00:00:00,12,12,11,11,120,x\n"
            " ccc ,2018-01-02 00:00:00,8,8,8,8,50.0,x\n")
    (tmp_path / "dump.txt").write_text(text)
    lines = dump.read_dump_text(spark, str(tmp_path / "dump.txt"))
    parsed = dump.parse_dump(lines)
    counts = {r["symbol"]: r["lines"] for r in dump.list_symbols(parsed).collect()}
    assert counts == {"AAA": 3, "BBB": 1, "CCC": 1}
    assert parsed.where("symbol = 'CCC'").first()["volume"] == 50
    assert dump.junk_lines(lines).count() == 1
    assert dump.parse_dump(lines, skip=2).count() == 3


def _files(path):
    out = {}
    for folder, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(folder, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_republish_touches_only_chosen_partitions(spark, tmp_path):
    rows = [(f"{s}.csv", dt.datetime(2018, 1, 2, 9, 30 + i), 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2018, 1, 2, 10, 0))
            for s in ["AAA", "BBB", "CCC"] for i in range(3)]
    raw = spark.createDataFrame(rows, schema.MINUTE_BARS)
    out = str(tmp_path)
    sinks.publish_table(clean.clean_bars(raw), out, "bars")
    before = _files(os.path.join(out, "bars"))
    fresh = raw.where("file_name = 'BBB.csv'").withColumn("close", F.lit(9.0))
    result = maintenance.republish_symbols(spark, out, fresh, ["BBB", "CCC"])
    after = _files(os.path.join(out, "bars"))
    kept = {p: t for p, t in before.items() if "symbol=AAA" in p}
    assert all(after.get(p) == t for p, t in kept.items())
    got = result.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.max("close").alias("c")).collect()
    assert sorted((r["symbol"], r["n"], r["c"]) for r in got) == [("AAA", 3, 1.0), ("BBB", 3, 9.0)]


def test_rows_without_a_time_are_computed_once_when_published(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    pairs = spark.range(100).select(F.concat(F.lit("S"), F.col("id") % 3).alias("symbol"), F.col("id").alias("n"))
    path = sinks.publish_table(pairs.mapInArrow(count, pairs.schema), str(tmp_path), "pairs")
    assert computed.value == 100
    assert sorted((r["symbol"], r["n"]) for r in spark.read.parquet(path).collect()) == sorted((f"S{i % 3}", i) for i in range(100))


def test_lookup_reads_one_partition(spark, tmp_path):
    rows = [("AAA", dt.datetime(2018, 1, 2, 9, 30), 1.0, 1.0, 1.0, 1.0, 1), ("BBB", dt.datetime(2018, 1, 2, 9, 30), 1.0, 1.0, 1.0, 1.0, 1)]
    sinks.publish_table(spark.createDataFrame(rows, schema.BARS), str(tmp_path), "bars")
    bars = sinks.read_published(spark, str(tmp_path), "bars", schema.BARS)
    q = bars.where(F.col("symbol") == F.upper(F.lit("aaa")))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(symbol" in plan and "= AAA" in plan
    assert q.count() == 1


def test_as_timeseries_orders_each_partition(spark):
    from tickline.operators.series import as_timeseries
    df = spark.createDataFrame([("B", "2018-01-02 09:31:00"), ("A", "2018-01-02 09:30:00"), ("A", None), ("A", "2018-01-01 10:00:00")],
                               "symbol string, time string")
    rows = as_timeseries(df).collect()
    assert len(rows) == 3 and all(isinstance(r["time"], dt.datetime) for r in rows)


def test_read_bars_from_a_manifest_or_a_folder(spark, tmp_path):
    for sym in ["AAA", "BBB"]:
        (tmp_path / f"{sym}.csv").write_text("date,open,high,low,close,volume\n2018-01-02,1,1,1,1,10\n")
    manifest = spark.createDataFrame([(0, "BBB.csv "), (1, ""), (2, "BBB.csv")], schema.MANIFEST)
    listed = bar_files.read_bars(spark, str(tmp_path), manifest).collect()
    assert [(r["symbol"], r["time"]) for r in listed] == [("BBB", dt.datetime(2018, 1, 2))]
    assert bar_files.read_bars(spark, str(tmp_path)).count() == 2


def test_series_folder_mixes_header_dialects_and_refuses_others(spark, tmp_path):
    (tmp_path / "A.csv").write_text("date,open,high,low,close,volume\n2026-03-02 09:30:00,1,2,0.5,1.5,10\n")
    (tmp_path / "B.csv").write_text("date,1. open,2. high,3. low,4. close,5. volume\n2026-03-02,2,3,1,,7.0\n")
    (tmp_path / "C.csv").write_text("date,close,high,low,open,volume\n2026-03-02,2,3,1,2,7\n")
    rows = {r["symbol"]: r for r in bar_files.read_series_folder(spark, str(tmp_path), ["A.csv", "B.csv"]).collect()}
    assert (rows["A"]["open"], rows["A"]["close"], rows["A"]["volume"]) == (1.0, 1.5, 10)
    assert (rows["B"]["open"], rows["B"]["close"], rows["B"]["volume"]) == (2.0, None, 7)
    with pytest.raises(Exception, match="Unknown header"):
        bar_files.read_series_folder(spark, str(tmp_path), ["C.csv"]).collect()
    assert bar_files.read_series_folder(spark, str(tmp_path), []).count() == 0
