"""How well each ticker covers the reference timeline, and where the timeline has holes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import seconds_between
from tickline.operators.ordering import DAY_SECONDS, next_in_order


def symbol_coverage(bars: DataFrame, aligned: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per ticker: bars, span, timeline times it matches and the share of the timeline."""
    span = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.min("time").alias("first_time"),
                                      F.max("time").alias("last_time"))
    matched = aligned.groupBy("symbol").agg(F.count(F.lit(1)).alias("matched_times"))
    total = timeline.select(F.count(F.lit(1))).scalar()
    j = span.join(matched, "symbol", "left").withColumn("matched_times", F.coalesce("matched_times", F.lit(0)))
    return j.select("symbol", "bars", "first_time", "last_time", F.col("matched_times").cast("bigint").alias("matched_times"),
                    F.when(total > 0, F.col("matched_times") / total).alias("coverage"))


def timeline_gaps(timeline: DataFrame, tolerance_seconds: int = 120) -> DataFrame:
    """Consecutive timeline times further apart than the tolerance: (gap_start, gap_end, seconds)."""
    t = timeline.where(F.col("time").isNotNull()).select("time")
    pairs = next_in_order(t, "time", ["time"], next_name="gap_end", split="time", width=DAY_SECONDS)
    gaps = pairs.where(F.col("gap_end").isNotNull()).select(F.col("time").alias("gap_start"), "gap_end")
    us = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    return gaps.where(us > tolerance_seconds * 1_000_000).select(
        "gap_start", "gap_end", seconds_between("gap_start", "gap_end").cast("bigint").alias("seconds"))
