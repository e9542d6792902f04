"""Roll-ups of clean one-minute bars: daily and five-minute bars, VWAP, profiles, histograms.

Each is one grouped aggregate with a partial half before the shuffle; opens
and closes are ``min_by``/``max_by`` on time, which keep a NULL price of the
first or last bar rather than skipping to another bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import bar_return


def _ohlcv() -> list:
    return [F.min_by("open", "time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max_by("close", "time").alias("close"), F.sum("volume").cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("bars")]


def daily_bars(bars: DataFrame) -> DataFrame:
    """(symbol, date, open, high, low, close, volume, bars) per calendar date of the bar time."""
    d = bars.withColumn("date", F.to_date("time"))
    return d.groupBy("symbol", "date").agg(*_ohlcv())


def resample_bars(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Bars rolled up into windows of ``minutes`` starting at multiples since midnight."""
    step = minutes * 60
    secs = F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")
    start = F.to_timestamp_ntz(F.date_format("time", "yyyy-MM-dd")) \
        + F.make_dt_interval(secs=(F.floor(secs / step) * step).cast("int"))
    w = bars.withColumn("window_start", start.cast("timestamp_ntz"))
    return w.groupBy("symbol", "window_start").agg(*_ohlcv())


def vwap_daily(bars: DataFrame) -> DataFrame:
    """Daily volume-weighted average close over bars with a close and a positive volume."""
    counts = F.col("close").isNotNull() & F.col("volume").isNotNull() & (F.col("volume") > 0)
    d = bars.withColumn("date", F.to_date("time")).withColumn("_ok", counts)
    agg = d.groupBy("symbol", "date").agg(
        F.sum(F.when(F.col("_ok"), F.col("volume"))).alias("_v"),
        F.sum(F.when(F.col("_ok"), F.col("close") * F.col("volume"))).alias("_pv"))
    return agg.select("symbol", "date", F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("volume"),
                      F.try_divide(F.col("_pv"), F.col("_v")).alias("vwap"))


def volume_profile_by_minute(bars: DataFrame) -> DataFrame:
    """Bars and volume by minute of day, all days together."""
    m = bars.withColumn("minute_of_day", (F.hour("time") * 60 + F.minute("time")).cast("int"))
    agg = m.groupBy("symbol", "minute_of_day").agg(
        F.count(F.lit(1)).alias("bars"), F.sum("volume").cast("bigint").alias("volume"),
        F.count("volume").alias("_nv"))
    return agg.select("symbol", "minute_of_day", "bars", "volume",
                      F.try_divide(F.col("volume").cast("double"), F.col("_nv").cast("double")).alias("mean_volume"))


def return_histogram(returns: DataFrame, width: float = 0.1) -> DataFrame:
    """Count of non-NULL returns per bucket floor(returns / width)."""
    r = returns.where(F.col("returns").isNotNull()) \
               .withColumn("bucket", F.floor(F.col("returns") / F.lit(width)).cast("bigint"))
    return r.groupBy("symbol", "bucket").agg(F.count(F.lit(1)).alias("bars"))


def extreme_returns(bars: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest moves of each ticker by absolute return, ties by earlier time.

    ``row_number() <= k`` plans as a window group limit, so each task keeps its
    own top k per ticker before the shuffle.
    """
    r = bars.select("symbol", "time", bar_return().alias("returns")).where(F.col("returns").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.abs("returns").desc(), F.col("time").asc())
    ranked = r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("symbol", F.col("rank").cast("int").alias("rank"), "time", "returns")
