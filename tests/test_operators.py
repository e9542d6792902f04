"""Small exact cases, brute-force comparisons and properties of the core operators."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickline.functions.columns import parse_whole
from tickline.operators import align, asof, clean, reconcile, series

T0 = dt.datetime(2018, 1, 2, 9, 30)


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def test_bar_returns_within_one_bar(spark):
    rows = [("A", at(0), 10.0, 11.0), ("A", at(60), 20.0, 19.0), ("A", at(120), 8.0, 8.0),
            ("A", at(180), 0.0, 5.0), ("A", at(240), None, 5.0), ("A", at(300), 5.0, None)]
    df = spark.createDataFrame(rows, "symbol string, time timestamp_ntz, open double, close double")
    got = [r["returns"] for r in series.bar_returns(df).orderBy("time").collect()]
    assert got[:3] == [10.0, -5.0, 0.0]
    assert got[3:] == [None, None, None]


RIGHT = [(0, 1.0), (90, 2.0), (100, 3.0), (320, 4.0), (521, 5.0), (610, None), (620, 7.0)]
EXPECTED = {0: (0, 1.0), 60: (90, 2.0), 200: (320, 4.0), 400: (None, None), 600: (610, None), 900: (None, None)}


def _right(spark, rows=RIGHT):
    return spark.createDataFrame([(at(t), v) for t, v in rows], "time timestamp_ntz, v double")


def test_forward_asof_tolerance_edges(spark):
    left = spark.createDataFrame([(at(t),) for t in EXPECTED], "time timestamp_ntz")
    got = asof.asof_join_forward(left, _right(spark), 120, right_cols={"v": "v"}).collect()
    for r in got:
        t = int((r["time"] - T0).total_seconds())
        want_t, want_v = EXPECTED[t]
        assert r["match_time"] == at(want_t), t
        assert r["v"] == want_v, t


def test_exact_join_is_tolerance_zero(spark):
    left = spark.createDataFrame([(at(t),) for t in EXPECTED], "time timestamp_ntz")
    exact = {r["time"]: (r["matched"], r["v"]) for r in
             asof.join_on_time(left, _right(spark), right_cols={"v": "v"}).collect()}
    zero = {r["time"]: (r["match_time"] is not None, r["v"]) for r in
            asof.asof_join_forward(left, _right(spark), 0, right_cols={"v": "v"}).collect()}
    assert exact == zero
    assert exact[at(0)] == (True, 1.0) and exact[at(60)] == (False, None)


def test_asof_keeps_duplicates_nulls_and_empty_right(spark):
    left = spark.createDataFrame([("A", at(60)), ("A", at(60)), ("A", None), (None, at(60))],
                                 "k string, time timestamp_ntz")
    right = spark.createDataFrame([("A", at(90), 1.0), ("A", at(90), 2.0), (None, at(60), 9.0)],
                                  "k string, time timestamp_ntz, v double")
    got = asof.asof_join_forward(left, right, 120, by=["k"], right_cols={"v": "v"}).collect()
    assert len(got) == 4
    matched = sorted((r["k"], r["v"]) for r in got if r["v"] is not None)
    assert matched == [("A", 2.0), ("A", 2.0)]
    empty = right.limit(0)
    assert asof.asof_join_forward(left, empty, 120, by=["k"], right_cols={"v": "v"}).where("v IS NOT NULL").count() == 0


def brute_asof(left, right, tol):
    out = []
    for lk, lt in left:
        best = None
        if lt is not None and lk is not None:
            for rk, rt, rv in right:
                if rk == lk and rt is not None and lt <= rt <= lt + tol:
                    if best is None or rt < best[0] or (rt == best[0] and (rv if rv is not None else -1) > (best[1] if best[1] is not None else -1)):
                        best = (rt, rv)
        out.append((lk, lt, best[0] if best else None, best[1] if best else None))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 1000))), max_size=25),
       st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 1000), st.one_of(st.none(), st.integers(0, 9))), max_size=25),
       st.sampled_from([0, 1, 30, 120, 500]))
def test_asof_equals_brute_force(spark, left, right, tol):
    ldf = spark.createDataFrame([(k, at(t)) for k, t in left], "k string, time timestamp_ntz")
    rdf = spark.createDataFrame([(k, at(t), None if v is None else float(v)) for k, t, v in right],
                                "k string, time timestamp_ntz, v double")
    got = asof.asof_join_forward(ldf, rdf, tol, by=["k"], right_cols={"v": "v"}).collect()
    got = sorted(((r["k"], r["time"], r["match_time"], r["v"]) for r in got), key=repr)
    want = brute_asof([(k, at(t)) for k, t in left], [(k, at(t), None if v is None else float(v)) for k, t, v in right],
                      dt.timedelta(seconds=tol))
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want]
    # Among equal right times the greatest value is kept, so values agree too.
    assert [d for *_, d in got] == [d for *_, d in want]


def test_align_matches_nearest_later_bar_per_symbol(spark):
    timeline = spark.createDataFrame([(at(t),) for t in [0, 60, 200, 400]], "time timestamp_ntz")
    rets = spark.createDataFrame([("X", at(t), float(v)) for t, v in RIGHT if v is not None] +
                                 [("Y", at(400), 0.5), ("Y", at(520), 0.7)],
                                 "symbol string, time timestamp_ntz, returns double")
    got = {(r["time"], r["symbol"]): (r["bar_time"], r["returns"]) for r in align.align_returns(timeline, rets).collect()}
    assert got[(at(0), "X")] == (at(0), 1.0)
    assert got[(at(60), "X")] == (at(90), 2.0)
    assert got[(at(200), "X")] == (at(320), 4.0)
    assert (at(400), "X") not in got
    assert got[(at(400), "Y")] == (at(400), 0.5)
    assert (at(0), "Y") not in got


def test_clean_bars_tie_rule(spark):
    rows = [("A.csv", at(0), 1.0, 1.0, 1.0, 1.0, 5.0, at(10)),
            ("A.csv", at(0), 2.0, 2.0, 2.0, 2.0, 5.0, at(20)),
            ("A.csv", at(0), 3.0, 3.0, 3.0, None, 5.0, at(20)),
            ("A.csv", at(60), 1.0, 1.0, 1.0, 1.0, None, at(30)),
            ("A.csv", at(60), 1.0, 1.0, 1.0, 1.0, 7.0, at(30)),
            ("A.csv", None, 1.0, 1.0, 1.0, 1.0, 7.0, at(30))]
    from tickline import schema
    df = spark.createDataFrame(rows, schema.MINUTE_BARS)
    got = {r["time"]: (r["close"], r["volume"]) for r in clean.dedupe_bars(df).collect()}
    assert got == {at(0): (2.0, 5), at(60): (1.0, 7)}


def test_close_to_close_uses_previous_clean_bar(spark):
    bars = spark.createDataFrame([("A", at(0), 10.0), ("A", at(600), None), ("A", at(660), 11.0), ("B", at(0), 0.0),
                                  ("B", at(60), 5.0)], "symbol string, time timestamp_ntz, close double")
    got = {(r["symbol"], r["time"]): (r["prev_time"], r["returns"]) for r in series.close_to_close_returns(bars).collect()}
    assert got[("A", at(0))] == (None, None)
    assert got[("A", at(600))] == (at(0), None)
    assert got[("A", at(660))] == (at(600), None)
    assert got[("B", at(60))] == (at(0), None)


def test_asof_plan_has_no_nested_loop(spark):
    left = spark.createDataFrame([(at(0),)], "time timestamp_ntz")
    plan = asof.asof_join_forward(left, _right(spark), 120, right_cols={"v": "v"})._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    timeline = spark.createDataFrame([(at(0),)], "time timestamp_ntz")
    rets = spark.createDataFrame([("X", at(0), 1.0)], "symbol string, time timestamp_ntz, returns double")
    plan = align.align_returns(timeline, rets)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_timeline_is_sent_in_few_rows(spark, monkeypatch):
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(align.F, "broadcast", lambda df: sent.append(df) or broadcast(df))
    returns = spark.createDataFrame([("A", at(60 * m), float(m)) for m in range(600)], "symbol string, time timestamp_ntz, returns double")
    assert align.align_returns(returns.select("time"), returns).count() == 600
    assert sum(df.count() for df in sent) <= 600 / 15 + 2


@pytest.mark.parametrize("form", ["returns", "bars"])
def test_rows_filled_in_are_not_shuffled(spark, form):
    bars = spark.createDataFrame([("A", at(0), 1.0, 1.0, 1.0, 1.0, 1)], "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume long")
    timeline = bars.select("time").distinct()
    filled = align.fill_bars(timeline, bars) if form == "bars" else \
        align.align_filled(timeline, align.align_returns(timeline, series.bar_returns(bars)), ["A", "B"])
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


@pytest.mark.parametrize("name", ["align_returns", "series_order", "close_to_close_returns", "correlation_matrix"])
def test_results_do_not_depend_on_partitioning(spark, name):
    from tests.helpers import assert_frames_match, data_root
    from tickline.plans import batch
    root = data_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    frames = []
    try:
        for parts in ["3", "17"]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            frames.append(getattr(batch, name)(spark, root).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    keys = {"align_returns": ["time", "symbol"], "series_order": ["symbol", "seq"],
            "close_to_close_returns": ["symbol", "time"], "correlation_matrix": ["symbol", "other"]}[name]
    assert_frames_match(frames[0], frames[1], keys, rel=1e-9, abs_tol=1e-12)


def test_keyed_asof_equals_scan_form(spark):
    left = spark.createDataFrame([("A", at(t), float(t)) for t in [0, 60, 200, 400, 600, 900]] + [("B", at(60), 1.0)],
                                 "symbol string, time timestamp_ntz, close double")
    scan = asof.asof_join_forward(left, _right(spark), 120, right_cols={"v": "v"}).collect()
    keyed = asof.asof_join_forward(left, _right(spark), 120, right_cols={"v": "v"}, left_key=["symbol", "time"]).collect()
    assert sorted(map(tuple, scan), key=repr) == sorted(map(tuple, keyed), key=repr)


def test_compare_sources_keeps_keys_of_both_sides_only(spark):
    t = [dt.datetime(2026, 3, 2, 9, 30 + i) for i in range(3)]
    files = spark.createDataFrame([("A", t[0], 1.0), ("A", t[1], 2.0)], "symbol string, time timestamp_ntz, close double")
    dump = spark.createDataFrame([("A", t[1], 2.0), ("A", t[2], 3.0)], "symbol string, time timestamp_ntz, close double")
    assert [tuple(r) for r in reconcile.compare_sources(files, dump).collect()] == [("A", t[1], 2.0, 2.0, True)]


def test_wide_alignment_of_tickers_named_like_columns_or_each_other(spark):
    t = dt.datetime(2026, 3, 2, 9, 30)
    aligned = spark.createDataFrame([(t, "TIME", 1.0), (t, "ABc", 2.0), (t, "ABC", 3.0)], "time timestamp_ntz, symbol string, returns double")
    wide = align.align_wide(aligned.select("time").distinct(), aligned, ["TIME", "ABc", "ABC", "NONE"])
    assert wide.columns == ["time", "r_TIME", "r_ABc", "r_ABC", "r_NONE"]
    assert tuple(wide.collect()[0]) == (t, 1.0, 2.0, 3.0, None)


def test_whole_numbers_that_are_none(spark):
    df = spark.createDataFrame([("123.0",), ("nan",), ("1e30",), ("",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_whole("v")).collect()] == [123, None, None, None, None, None]
