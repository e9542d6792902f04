"""The reference timeline and the alignment of every ticker's returns on it.

The timeline is the set of distinct bar times of the reference ticker. A
ticker's value at timeline time t is taken from its bar with the least time in
[t, t + tolerance]. So a bar at time b serves the timeline times in
[b - tolerance, b] that come after the ticker's bar before it, and no other bar
serves them. The timeline, a single ticker's minutes, is sent to all bars with one
row for each quarter of an hour, since a row for each minute takes several times the memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import time_bucket

BUCKET_SECONDS = 900  # wider ones take less memory, but a bar is compared with more times


def reference_timeline(bars: DataFrame, reference_symbol: str) -> DataFrame:
    """Distinct non-NULL bar times of the reference ticker: (time)."""
    return bars.where((F.col("symbol") == reference_symbol) & F.col("time").isNotNull()) \
               .select("time").distinct()


def align_returns(timeline: DataFrame, returns: DataFrame, tolerance_seconds: int = 120,
                  value: str = "returns") -> DataFrame:
    """Long aligned values: (time, symbol, bar_time, <value>) for each timeline time with a match.

    ``returns`` holds (symbol, time, <value>) with one row per (symbol, time).
    At most one row comes out per (time, symbol); unmatched pairs have none.
    """
    tolerance = F.make_dt_interval(secs=F.lit(int(tolerance_seconds)))
    width = max(int(tolerance_seconds), BUCKET_SECONDS)
    # A bucket also holds the times just before it, which its first bars serve.
    buckets = F.array_distinct(F.array(time_bucket("time", width), time_bucket(F.col("time") + tolerance, width)))
    t = timeline.where(F.col("time").isNotNull()).select("time", F.explode(buckets).alias("_b")).groupBy("_b").agg(F.collect_set("time").alias("_times"))
    # A bar near midnight also stands on the next date, where the bar after it looks for it.
    b = returns.where(F.col("time").isNotNull()).select(
        "symbol", F.col("time").alias("_bt"), F.col(value).alias("_v"),
        F.explode(F.sequence(F.to_date("time"), F.to_date(F.col("time") + tolerance))).alias("_day"))
    before = F.lag("_bt").over(Window.partitionBy("symbol", "_day").orderBy("_bt"))
    b = b.withColumn("_before", before).where(F.col("_day") == F.to_date("_bt"))
    b = b.withColumns({"_from": F.col("_bt") - tolerance, "_b": time_bucket("_bt", width)})
    served = F.filter("_times", lambda t: (t <= F.col("_bt")) & (t >= F.col("_from")) & F.coalesce(t > F.col("_before"), F.lit(True)))
    return b.join(F.broadcast(t), "_b").select(F.explode(served).alias("time"), "symbol", F.col("_bt").alias("bar_time"), F.col("_v").alias(value))


def align_filled(timeline: DataFrame, aligned: DataFrame, symbols: list[str], value: str = "returns",
                 fill: float = 0.0) -> DataFrame:
    """The full grid of timeline times and symbols, gaps and NULLs filled.

    A ticker's values of a date are packed into one row and completed there from the
    date's times, so the grid itself, which can be far larger than the bars, is never shuffled.
    """
    day = F.to_date("time").alias("date")
    minutes = timeline.where(F.col("time").isNotNull()).groupBy(day).agg(F.collect_set("time").alias("times"))
    packed = aligned.groupBy(day, "symbol").agg(F.collect_list(F.struct("time", F.coalesce(F.col(value), F.lit(fill)).alias(value))).alias("_x"))
    grid = minutes.select("date", F.explode(F.array(*[F.lit(s) for s in symbols]).cast("array<string>")).alias("symbol"))
    joined = grid.join(packed, ["date", "symbol"], "left").join(F.broadcast(minutes), "date")
    gaps = F.when(F.col("_x").isNull(), F.col("times")).otherwise(F.array_except("times", F.col("_x.time")))
    filler = F.transform(gaps, lambda t: F.struct(t.alias("time"), F.lit(fill).alias(value)))
    rows = F.when(F.col("_x").isNull(), filler).otherwise(F.concat("_x", filler))
    return joined.select("symbol", F.inline(rows)).select("time", "symbol", value)


def align_wide(timeline: DataFrame, aligned: DataFrame, symbols: list[str], value: str = "returns",
               prefix: str = "r_") -> DataFrame:
    """One row per timeline time, one column ``r_<SYMBOL>`` per symbol.

    Columns are matched by position, since tickers may be named like the time
    column or differ from each other only in case.
    """
    numbered = [f"_{i}" for i in range(len(symbols))]
    pivoted = aligned.groupBy("time").pivot("symbol", symbols).agg(F.first(value)).toDF("time", *numbered)
    wide = timeline.select("time").join(pivoted, "time", "left")
    return wide.select("time", *[F.col(c).cast("double") for c in numbered]).toDF("time", *[f"{prefix}{s}" for s in symbols])


def fill_bars(timeline: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ticker's bars on the timeline, with gaps filled by its last close at zero volume.

    Rows start at a ticker's first bar with a close and run to the timeline's end:
    (symbol, time, prices, volume, filled). A bar without a close counts as a gap. Each bar
    gives the timeline times of its date from its own to the ticker's next bar; those before a
    date's first bar come from a table of the last closes of all dates. Only bars are
    shuffled, never the filled rows, and no task holds a whole ticker.
    """
    values = ["open", "high", "low", "close", "volume"]
    day = F.to_date("time").alias("date")
    minutes = timeline.where(F.col("time").isNotNull()).groupBy(day).agg(F.sort_array(F.collect_set("time")).alias("times"))  # a day's minutes
    days = [r[0] for r in minutes.select("date").collect()]  # calendar dates
    hours = minutes.select("date", "times", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "date", "hour", F.size(F.filter("times", lambda t: F.hour(t) < F.col("hour"))).alias("earlier"),
        F.filter("times", lambda t: F.hour(t) == F.col("hour")).alias("within"))
    priced = bars.where(F.col("time").isNotNull() & F.col("close").isNotNull()).select("symbol", day, F.hour("time").alias("hour"), "time", *values)
    # How many of the date's timeline times come before the bar.
    start = F.col("earlier") + F.size(F.filter("within", lambda t: t < F.col("time")))
    placed = priced.join(F.broadcast(hours), ["date", "hour"], "left").select("symbol", "date", "time", *values, start.alias("start"))

    following = F.lead("start").over(Window.partitionBy("symbol", "date").orderBy("time"))
    spans = placed.withColumn("end", following).join(F.broadcast(minutes), "date")
    served = F.slice("times", F.col("start") + 1, F.coalesce("end", F.size("times")) - F.col("start"))
    points = spans.select("symbol", F.col("time").alias("bar_time"), *values, F.explode(served).alias("time"))
    exact = F.col("time") == F.col("bar_time")
    after = points.select("symbol", "time", *[F.when(exact, F.col(c)).otherwise(F.col("close")).alias(c) for c in values[:-1]],
                          F.when(exact, F.col("volume")).otherwise(0).alias("volume"), (~exact).alias("filled"))

    ends = placed.groupBy("symbol", "date").agg(F.max_by("close", "time").alias("last"), F.min("start").alias("start"))
    shown = F.filter(F.array(*[F.lit(d) for d in days]).cast("array<date>"), lambda d: d >= F.col("first"))
    grid = ends.groupBy("symbol").agg(F.min("date").alias("first")).select("symbol", F.explode(shown).alias("date"))
    dates = ends.unionByName(grid, allowMissingColumns=True).groupBy("symbol", "date").agg(F.max("last").alias("last"), F.max("start").alias("start"))
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = dates.withColumn("close", F.last("last", ignorenulls=True).over(so_far)).where(F.col("close").isNotNull())
    opening = carried.join(F.broadcast(minutes), "date").select(
        "symbol", "close", F.explode(F.slice("times", F.lit(1), F.coalesce("start", F.size("times")))).alias("time"))
    before = opening.select("symbol", "time", *[F.col("close").alias(c) for c in values[:-1]],
                            F.lit(0).cast("bigint").alias("volume"), F.lit(True).alias("filled"))
    return after.unionByName(before)
