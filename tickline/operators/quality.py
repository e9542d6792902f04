"""Checks on raw series rows: defect counts per ticker and the rows to set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import strip_csv

LATE_AFTER = "INTERVAL 61 MINUTES"  # one hour after the bar's minute has ended


def _null_price() -> Column:
    return F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()


def _bad_range() -> Column:
    all_set = ~_null_price()
    outside = (F.col("high") < F.col("low")) | (F.col("open") < F.col("low")) | (F.col("open") > F.col("high")) \
        | (F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))
    return all_set & outside


def reject_reason() -> Column:
    """The first failing check of a raw row, NULL if it passes."""
    return (F.when(F.col("time").isNull(), F.lit("null_time"))
             .when(_null_price(), F.lit("null_price"))
             .when(F.col("open") == 0, F.lit("zero_open"))
             .when(_bad_range(), F.lit("bad_range")))


def split_rejects(minute_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with ``reason``); together they are exactly the input."""
    tagged = minute_bars.withColumn("reason", reject_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def bar_quality_report(minute_bars: DataFrame) -> DataFrame:
    """Per ticker: rows, repeats, revised keys, missing values, zero opens, bad ranges, late rows.

    Three grouped aggregates, each smaller than the one before: distinct rows
    with their multiplicity, then (ticker, time) keys, then tickers.
    """
    cols = ["file_name", "time", "open", "high", "low", "close", "volume", "ingested_at"]
    distinct = minute_bars.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    late = F.col("time").isNotNull() & (F.col("ingested_at") > F.col("time") + F.expr(LATE_AFTER))
    flagged = distinct.select(
        strip_csv("file_name").alias("symbol"), "time", "_c",
        F.when(F.col("time").isNull(), F.col("_c")).alias("_null_time"),
        F.when(_null_price(), F.col("_c")).alias("_null_price"),
        F.when(F.col("open") == 0, F.col("_c")).alias("_zero_open"),
        F.when(_bad_range(), F.col("_c")).alias("_bad_range"),
        F.when(late, F.col("_c")).alias("_late"))
    keys = flagged.groupBy("symbol", "time").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(c).alias(c) for c in ["_null_time", "_null_price", "_zero_open", "_bad_range", "_late"]])
    per = keys.groupBy("symbol").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("_d"),
        F.count_if(F.col("time").isNotNull() & (F.col("_distinct") >= 2)).alias("revised_keys"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c[1:]) for c in
          ["_null_time", "_null_price", "_zero_open", "_bad_range", "_late"]])
    return per.select("symbol", F.col("rows").cast("bigint").alias("rows"),
                      (F.col("rows") - F.col("_d")).cast("bigint").alias("repeated_rows"),
                      F.col("revised_keys").cast("bigint").alias("revised_keys"),
                      *[F.col(c).cast("bigint").alias(c) for c in ["null_time", "null_price", "zero_open", "bad_range"]],
                      F.col("late").cast("bigint").alias("late_rows"))
