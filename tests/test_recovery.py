"""Jobs that keep a lasting record: stops lose nothing, and reruns do only what is left."""

import datetime as dt
import os

import pytest

from tests.helpers import data_root
from tickline import schema
from tickline.plans import batch, collect, sync, versions
from tickline.sources import sinks

AT = dt.datetime(2026, 3, 2, 9, 30)


def bar_rows(spark, closes):
    rows = [(f"{s}.csv", AT, 1.0, 1.0, 1.0, float(c), 1.0, AT) for s, c in closes.items()]
    return spark.createDataFrame(rows, schema.MINUTE_BARS)


@pytest.mark.parametrize("stop", ["publish_table", "create_file"])
def test_readers_keep_a_whole_version_when_publishing_stops(spark, tmp_path, monkeypatch, stop):
    out = str(tmp_path)
    assert versions.publish_version(spark, out, bar_rows(spark, {"A": 2, "B": 3})) == 1
    real, calls = getattr(sinks, stop), []

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == (2 if stop == "publish_table" else 1):
            raise InterruptedError
        return real(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(sinks, stop, stopping)
        with pytest.raises(InterruptedError):
            versions.publish_version(spark, out, bar_rows(spark, {"A": 4, "GONE": 5}))

    def read():
        return {name: sorted((r.symbol, r["close" if name == "bars" else "returns"]) for r in df.collect())
                for name, df in versions.read_version(spark, out).items()}

    assert read() == {"bars": [("A", 2.0), ("B", 3.0)], "returns": [("A", 100.0), ("B", 200.0)]}
    assert versions.publish_version(spark, out, bar_rows(spark, {"A": 6})) == 2
    assert read() == {"bars": [("A", 6.0)], "returns": [("A", 500.0)]}
    assert versions.read_version(spark, out, 1)["bars"].count() == 2


def test_only_changed_series_files_are_read(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()

    def write(name, *closes):
        lines = [f"2026-03-02 09:3{i}:00,1,1,1,{c},10" for i, c in enumerate(closes)]
        (folder / name).write_text("\n".join(["date,open,high,low,close,volume", *lines]) + "\n")
        os.utime(folder / name, (1_700_000_000 + len(seen),) * 2)

    def run():
        seen.append(0)
        return {r.file_name: (r.status, r.bars, r.added, r.revised) for r in sync.sync_series_folder(spark, str(folder), out).collect()}

    seen = []
    write("A.csv", 1, 2)
    write("B.csv", 3)
    assert run() == {"A.csv": ("new", 2, 2, 0), "B.csv": ("new", 1, 1, 0)}
    (folder / "B.csv").write_bytes(b"x" * (folder / "B.csv").stat().st_size)  # never read again, so this is not noticed
    os.utime(folder / "B.csv", (1_700_000_000,) * 2)
    write("A.csv", 1, 5, 6)
    write("EMPTY.csv")
    assert run() == {"A.csv": ("changed", 3, 1, 1), "B.csv": ("unchanged", 1, 0, 0), "EMPTY.csv": ("new", 0, 0, 0)}
    write("A.csv")
    assert run()["A.csv"] == ("unchanged", 0, 0, 0)
    stored = [p for p in (tmp_path / "out" / "bars").rglob("*.parquet")]
    assert run() == {"A.csv": ("unchanged", 0, 0, 0), "B.csv": ("unchanged", 1, 0, 0), "EMPTY.csv": ("unchanged", 0, 0, 0)}
    assert stored == [p for p in (tmp_path / "out" / "bars").rglob("*.parquet")]
    assert [r.symbol for r in sinks.read_published(spark, out, "bars", schema.BARS).collect()] == ["B"]


def test_skipping_dump_lines_moves_no_text(spark):
    plan = batch.dump_after_skip(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan and "Window" not in plan
