"""Quotes for typed lookups don't depend on how the two feeds are cut or which runs ahead."""

import datetime as dt
import itertools
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tickline import schema
from tickline.streaming import quotes
from tickline.streaming.common import run_to_end

START = dt.datetime(2026, 3, 2, 22, 0)


def minute(m):
    return START + dt.timedelta(minutes=float(m))


def feeds():
    """Four hours around midnight: bars land late, repeatedly and revised; tickers are typed in any case."""
    rng = np.random.default_rng(5)
    bars = []
    for landed in range(0, 240, 3):
        for s in ("AB", "XY", "AB"):
            at = landed - int(rng.integers(0, 90))
            bars.append((f"{s}.csv", None if rng.random() < 0.1 else minute(at), 1.0, 1.0, 1.0, None if rng.random() < 0.1 else float(rng.integers(1, 9)), 1.0, minute(landed)))
    texts = ["ab", "AB", "xy", "Xy", "zz", "", None, "ab ", "late"]
    typed = [(i, 1, minute(m), texts[i % len(texts)]) for i, m in enumerate(np.sort(rng.integers(-10, 280, 90)))]
    return bars, typed


def expected(bars, typed):
    rows = set()
    for i, _, at, text in typed:
        symbol = None if text is None else text.upper()
        landed = [(b[1], b[7], b[5] is not None, b[5] or 0) for b in bars if b[0] == f"{symbol}.csv" and b[1] and b[7] <= at]
        known = symbol in ("AB", "XY")
        best = max(landed, default=None) if known else None
        rows.add((i, symbol, known, best and best[0], best[3] if best and best[2] else None))
    return rows


def land(spark, folder, rows, columns, first):
    """One file, landed after all earlier ones."""
    os.makedirs(folder, exist_ok=True)
    part = spark.createDataFrame(rows, columns).toArrow()
    pq.write_table(part, f"{folder}/{first:03}.parquet")
    os.utime(f"{folder}/{first:03}.parquet", (1_700_000_000 + first,) * 2)


@pytest.mark.parametrize("order", ["bars ahead", "lookups ahead", "together"])
def test_any_order_and_restarts_give_the_same_answers(spark, tmp_path, order):
    bars, typed = feeds()
    manifest = spark.createDataFrame([(1, "AB.csv"), (2, " XY.csv\r")], schema.MANIFEST)
    a, b, out = str(tmp_path / "typed"), str(tmp_path / "bars"), str(tmp_path / "out")
    steps = {"bars ahead": ["bbb", "tt", "t"], "lookups ahead": ["ttt", "b", "bb"], "together": ["tb", "bt", "tb"]}[order]
    count = itertools.count()
    cut = {"b": iter(np.array_split(np.arange(len(bars)), 3)), "t": iter(np.array_split(np.arange(len(typed)), 3))}
    land(spark, a, [], schema.LOOKUP_REQUESTS, next(count))
    land(spark, b, [], schema.MINUTE_BARS, next(count))
    for step in steps:
        for kind in step:
            rows = [(bars if kind == "b" else typed)[i] for i in next(cut[kind])]
            land(spark, b if kind == "b" else a, rows, schema.MINUTE_BARS if kind == "b" else schema.LOOKUP_REQUESTS, next(count))
        run_to_end(quotes.lookup_quotes(spark, a, b, manifest, out, files_per_trigger=1))  # each run is a restart
    for _ in range(2):  # settling twice answers nothing twice
        quotes.answer_waiting(spark, out)
    got = quotes.read_quotes(spark, out).collect()
    assert len(got) == len(typed) and {tuple(r) for r in got} == expected(bars, typed)
