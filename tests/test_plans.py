"""Plan properties that matter at scale, read from the executed (adaptive) plans."""

import re

import pytest

from tests.helpers import data_root
from tickline.operators import asof
from tickline.plans import batch
from tickline.plans.market import MarketData


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_top_k_per_ticker_is_limited_before_the_shuffle(spark):
    plan = final_plan(batch.extreme_returns(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reference_filter_reaches_the_parquet_reader(spark):
    md = MarketData(spark, data_root("sf0.001"))
    plan = md.timeline._jdf.queryExecution().executedPlan().toString()
    assert "In(file_name," in plan


def test_asof_join_spreads_by_time_bucket(spark):
    md = MarketData(spark, data_root("sf0.001"))
    left = md.clean.select("symbol", "time", "close")
    right = md.reference_clean.select("time", "close")
    plan = final_plan(asof.asof_join_forward(left, right, 120, right_cols={"close": "ref_close"}))
    assert "SinglePartition" not in plan and "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_reference_closes_are_matched_without_grouping_the_bars_again(spark):
    plan = final_plan(batch.asof_reference_close(spark, data_root("sf0.001")))
    assert "Join" in plan and "Aggregate" not in plan.split("Join")[0]


@pytest.mark.parametrize("name", ["beta_to_reference", "correlate_with", "lead_lag_to_reference"])
def test_one_ticker_against_all_sorts_no_rows_for_the_join(spark, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a reference ticker too large to broadcast
    try:
        plan = final_plan(getattr(batch, name)(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_correlation_aligns_once_and_joins_no_pairs(spark):
    plan = final_plan(batch.correlation_matrix(spark, data_root("sf0.001")))
    assert plan.count("FlatMapGroupsInArrow") == 1 and plan.count("Join") <= 2
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["lookup_close", "lookup_returns", "first_four_returns"])
def test_ticker_queries_push_file_names_to_the_scan(spark, name):
    plan = getattr(batch, name)(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "In(file_name" in plan.split("PushedFilters:", 1)[1]
