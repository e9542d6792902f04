"""Streaming jobs over small landing folders: several micro-batches, a restart, odd rows."""

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickline import schema
from tickline.operators import clean
from tickline.streaming import bars, feeds
from tickline.streaming.common import run_to_end
from tests.helpers import assert_frames_match

T0 = dt.datetime(2026, 3, 2, 9, 30)


def m(i, s=0):
    return T0 + dt.timedelta(minutes=i, seconds=s)


# Made-up landed rows: repeats, a revision, a late row, a zero open and a row without time.
BATCHES = [
    [("AAA.csv", m(0), 10.0, 11.0, 9.0, 10.5, 100.0, m(1)), ("AAA.csv", m(1), 10.5, 11.0, 10.0, 10.0, 50.0, m(2)),
     ("BBB.csv", m(0), 5.0, 5.0, 5.0, 5.0, None, m(2)), ("BBB.csv", None, 5.0, 5.0, 5.0, 5.0, 1.0, m(2))],
    [("AAA.csv", m(0), 10.0, 11.0, 9.0, 10.5, 100.0, m(1)),            # exact repeat
     ("AAA.csv", m(1), 10.5, 11.0, 10.0, 10.2, 60.0, m(3)),            # revision, landed later
     ("AAA.csv", m(7), 10.2, 10.4, 10.1, 10.3, 70.0, m(8))],
    [("BBB.csv", m(1), 0.0, 5.0, 4.0, 5.0, 10.0, m(40)),               # late and zero open
     ("AAA.csv", m(12), 10.3, 10.3, 10.3, 10.3, 5.0, m(13))],
]
LATER = [("AAA.csv", m(13), 10.3, 10.5, 10.3, 10.5, 8.0, m(14)), ("AAA.csv", m(1), 1.0, 1.0, 1.0, 1.0, 1.0, m(2))]


def land(spark, folder, batches, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        pdf = pd.DataFrame(rows, columns=schema.MINUTE_BARS.fieldNames())
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_600_000_000 + i * 60, 1_600_000_000 + i * 60))


def all_rows(spark, batches):
    return spark.createDataFrame([r for b in batches for r in b], schema.MINUTE_BARS)


def test_ingest_upserts_survive_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES)
    run_to_end(bars.ingest_upserts(spark, landing, out))
    land(spark, landing, [LATER], start=len(BATCHES))
    run_to_end(bars.ingest_upserts(spark, landing, out))
    got = bars.read_upserted_bars(spark, out).toPandas()
    want = clean.clean_bars(all_rows(spark, BATCHES + [LATER]), with_ingested=True).toPandas()
    assert_frames_match(got, want, ["symbol", "time"])
    assert spark.read.parquet(os.path.join(out, "rejected_rows")).count() == 1


def test_a_limit_of_files_splits_a_backlog(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, BATCHES)

    def batches(name, job, **options):
        out = str(tmp_path / f"{name}-{options.get('files_per_trigger')}")
        started = job(spark, landing, out, **options)
        for q in started if isinstance(started, list) else [started]:
            run_to_end(q)
        return out, len([f for f in os.listdir(os.path.join(out, "_checkpoints", name, "commits")) if f.isdigit()])

    reads = {"bars": (bars.ingest_upserts, bars.read_upserted_bars), "latest_bars": (bars.latest_bar, bars.read_latest_bars),
             "window_volume": (bars.window_volume, bars.read_window_volume)}
    for name, (job, read) in reads.items():
        (whole, one), (split, several) = batches(name, job), batches(name, job, files_per_trigger=1)
        assert several == len(BATCHES) > one, name
        assert sorted(map(str, read(spark, whole).collect())) == sorted(map(str, read(spark, split).collect())), name


def test_returns_log_and_dedupe_exactly_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES[:2])
    run_to_end(bars.returns_log(spark, landing, out))
    run_to_end(bars.dedupe_log(spark, landing, out))
    land(spark, landing, BATCHES[2:], start=2)
    run_to_end(bars.returns_log(spark, landing, out))
    run_to_end(bars.dedupe_log(spark, landing, out))
    timed = all_rows(spark, BATCHES).where(F.col("time").isNotNull())
    assert spark.read.parquet(os.path.join(out, "returns_log")).count() == timed.count()
    assert spark.read.parquet(os.path.join(out, "bars_dedup")).count() == timed.distinct().count()


def test_latest_bar_ignores_earlier_late_rows(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES)
    run_to_end(bars.latest_bar(spark, landing, out))
    got = {r["symbol"]: (r["time"], r["close"]) for r in bars.read_latest_bars(spark, out).collect()}
    assert got == {"AAA": (m(12), 10.3), "BBB": (m(1), 5.0)}


def test_window_volume_leaves_out_late_rows(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES)
    for q in bars.window_volume(spark, landing, out):
        run_to_end(q)
    got = {(r["symbol"], r["window_start"]): (r["bars"], r["volume"])
           for r in bars.read_window_volume(spark, out).collect()}
    assert got == {("AAA", m(0)): (4, 310), ("AAA", m(5)): (1, 70), ("AAA", m(10)): (1, 5), ("BBB", m(0)): (1, None)}
    assert spark.read.parquet(os.path.join(out, "late_rows")).count() == 1


def test_window_volume_survives_a_future_bar_and_a_restart(spark, tmp_path):
    """Made-up bars, one of them dated a month ahead, landing a minute after their time."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def row(minute, landed=None, days=0):
        time = m(minute) + dt.timedelta(days=days)
        return ("AAA.csv", time, 1.0, 1.0, 1.0, 1.0, 10.0, m(minute + 1 if landed is None else landed))

    land(spark, landing, [[row(0)], [row(0, landed=2, days=30)], [row(3), row(6)]])
    for _ in range(2):  # the second run finds nothing new
        for q in bars.window_volume(spark, landing, out):
            run_to_end(q)
    land(spark, landing, [[row(4)], [row(8)]], start=3)
    for q in bars.window_volume(spark, landing, out):
        run_to_end(q)
    got = {r["window_start"]: r["bars"] for r in bars.read_window_volume(spark, out).collect()}
    assert got[m(0)] == 3 and got[m(5)] == 2 and len(got) == 3
    assert bars.read_window_volume(spark, out, final_only=True).count() == 0


def test_lookup_answers_once_per_request(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    reqs = pd.DataFrame({"request_id": [1, 2, 3, 4], "session_id": [9, 9, 9, 8],
                         "typed_at": [m(0), m(0, 1), m(0, 2), m(1)], "text": ["q", "qidx", None, "straße"]})
    reqs.to_parquet(os.path.join(landing, "a.parquet"), index=False, coerce_timestamps="us")
    manifest = spark.createDataFrame([(0, "QIDX.csv "), (1, "STRASSE.csv")], schema.MANIFEST)
    run_to_end(feeds.lookup_answers(spark, landing, manifest, out))
    run_to_end(feeds.lookup_answers(spark, landing, manifest, out))
    got = {r["request_id"]: (r["symbol"], r["known"]) for r in spark.read.parquet(os.path.join(out, "lookup_answers")).collect()}
    assert got == {1: ("Q", False), 2: ("QIDX", True), 3: (None, False), 4: ("STRASSE", True)}


def _parquet_files(path):
    found = {}
    for folder, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(folder, n)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_redelivered_rows_rewrite_nothing(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES[:1])
    run_to_end(bars.ingest_upserts(spark, landing, out))
    before = _parquet_files(os.path.join(out, "bars"))
    land(spark, landing, [BATCHES[0]], start=1)  # the same rows delivered again
    run_to_end(bars.ingest_upserts(spark, landing, out))
    assert _parquet_files(os.path.join(out, "bars")) == before


def test_alignment_is_completed_after_a_stop_between_its_writes(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, BATCHES)
    aligned = []
    for stopped in (False, True):
        out = str(tmp_path / f"out-{stopped}")
        if stopped:  # the bars were stored, but the alignment was not
            rows = clean.standard_bars(spark.read.schema(schema.MINUTE_BARS).parquet(landing)).where(F.col("time").isNotNull())
            bars.upsert_bars(spark, clean.latest_rows(rows).select(*bars.UPSERT_COLUMNS), out)
        run_to_end(bars.alignment(spark, landing, out, "AAA"))
        aligned.append(sorted((r["symbol"], r["time"], r["bar_time"]) for r in bars.read_aligned(spark, out).collect()))
    assert ("AAA", m(7), m(7)) in aligned[0] and ("BBB", m(0), m(0)) in aligned[0]
    assert aligned[0] == aligned[1]


def test_alignment_writes_few_files_for_each_date(spark, tmp_path):
    """Tasks that each hold all dates would write a file for every date and task."""
    landing, out, days = str(tmp_path / "landing"), str(tmp_path / "out"), 12
    land(spark, landing, [[(f"{s}.csv", m(1440 * d), 1.0, 1.0, 1.0, 1.0, 1.0, m(1440 * d + 1)) for d in range(days) for s in ["AAA", *range(40)]]])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_to_end(bars.alignment(spark, landing, out, "AAA"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert bars.read_aligned(spark, out).count() == 41 * days
    assert len(_parquet_files(os.path.join(out, "aligned"))) <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_stop_while_partitions_are_replaced_loses_no_row(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES)
    run_to_end(bars.ingest_upserts(spark, landing, out))
    land(spark, landing, [LATER], start=len(BATCHES))

    def stop(spark, staged, root, name, *args):  # the old partitions are gone, the new ones not in place yet
        for folder in [next((tmp_path / "out" / "bars").glob("date=*"))]:
            folder.rename(tmp_path / "removed")
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(bars.sinks, "_put_in_place", stop)
        with pytest.raises(Exception, match="InterruptedError"):
            run_to_end(bars.ingest_upserts(spark, landing, out))
    run_to_end(bars.ingest_upserts(spark, landing, out))
    want = clean.clean_bars(all_rows(spark, [*BATCHES, LATER]), with_ingested=True)
    assert {tuple(r) for r in bars.read_upserted_bars(spark, out).collect()} == {tuple(r) for r in want.select(*bars.UPSERT_COLUMNS).collect()}


def test_a_batch_writes_one_folder_per_date(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES)
    run_to_end(bars.ingest_upserts(spark, landing, out))
    dates = {r["time"].date() for r in bars.read_upserted_bars(spark, out).collect()}
    assert {p.name for p in (tmp_path / "out" / "bars").iterdir() if p.is_dir()} == {f"date={d}" for d in dates}


def test_upserts_read_only_the_dates_of_a_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, BATCHES)
    run_to_end(bars.ingest_upserts(spark, landing, out))
    plan = bars.stored_bars(spark, out, "bars", [m(0).date()])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*date#\d+ (=|IN)", plan)


def test_dump_split_starts_again_after_a_stop_left_no_header(spark, tmp_path):
    lines = [(1, "ticker,date,open,high,low,close,volume,flag"), (2, "aaa,2026-03-02 09:30:00,1,1,1,1,5,x")]
    spark.createDataFrame(lines, schema.DUMP_LINES).write.parquet(str(tmp_path / "landing"))
    (tmp_path / "out" / "_header").mkdir(parents=True)
    run_to_end(feeds.dump_split(spark, str(tmp_path / "landing"), str(tmp_path / "out")))
    assert [r["symbol"] for r in feeds.read_split(spark, str(tmp_path / "out")).collect()] == ["AAA"]
