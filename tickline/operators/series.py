"""Series built from clean bars: closes, returns, order, heads, previous bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import bar_return, pct_change
from tickline.operators.ordering import DAY_SECONDS, number_rows

NORMALIZED_NAMES = {
    "date": "time",
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. volume": "volume",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename 'date' to 'time' and the numbered price headers to plain ones; absent names are ignored."""
    present = {k: v for k, v in NORMALIZED_NAMES.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def as_timeseries(df: DataFrame, time_col: str = "time", by: str = "symbol") -> DataFrame:
    """A table as time-ordered series: time cast to timestamp_ntz, NULL times dropped.

    Rows are range-partitioned on (symbol, time) and sorted within partitions,
    so each partition holds a contiguous stretch of one or more series in time
    order, and a long series is spread over several partitions.
    """
    timed = df.withColumn(time_col, F.col(time_col).try_cast("timestamp_ntz")).where(F.col(time_col).isNotNull())
    return timed.repartitionByRange(by, time_col).sortWithinPartitions(by, time_col)


def close_series(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "time", "close")


def bar_returns(bars: DataFrame) -> DataFrame:
    """Open-to-close percentage return of each bar: 100 * ((close - open) / open)."""
    return bars.select("symbol", "time", bar_return().alias("returns"))


def series_order(rows: DataFrame) -> DataFrame:
    """Number each symbol's rows in time order (then landing time, then close, NULL first)."""
    timed = rows.where(F.col("time").isNotNull())
    order = [F.col("time").asc(), F.col("ingested_at").asc(), F.col("close").asc_nulls_first(),
             F.col("open").asc_nulls_first(), F.col("high").asc_nulls_first(),
             F.col("low").asc_nulls_first(), F.col("volume").asc_nulls_first()]
    numbered = number_rows(timed, order, by=["symbol"], name="seq", split="time", width=DAY_SECONDS)
    return numbered.select("symbol", "seq", "time", "open", "high", "low", "close", "volume", "ingested_at")


def series_head(bars: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` bars of every symbol by time.

    ``row_number() <= n`` plans as a window group limit: each task keeps only
    its own first n rows per symbol before the shuffle, so a hot symbol does
    not flood one task.
    """
    w = Window.partitionBy("symbol").orderBy("time")
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def close_to_close_returns(bars: DataFrame) -> DataFrame:
    """Percentage change of each close from the symbol's previous clean bar.

    The previous bar is found within the symbol's day; a day's first bar takes the
    last bar of the symbol's day before, from a table of one row per symbol and day.
    """
    b = bars.select("symbol", F.to_date("time").alias("_day"), "time", "close", F.struct("time", "close").alias("_bar"))
    last = b.groupBy("symbol", "_day").agg(F.max_by("_bar", "time").alias("_last"))
    before = last.select("symbol", "_day", F.lag("_last").over(Window.partitionBy("symbol").orderBy("_day")).alias("_before"))
    in_day = b.withColumn("_prev", F.lag("_bar").over(Window.partitionBy("symbol", "_day").orderBy("time")))
    prev = F.coalesce("_prev", "_before")
    return in_day.join(before, ["symbol", "_day"]).select(
        "symbol", "time", prev["time"].alias("prev_time"), pct_change("close", prev["close"]).alias("returns"))
