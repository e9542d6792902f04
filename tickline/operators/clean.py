"""From raw series rows to one clean bar per ticker and minute.

Raw rows repeat (the reference ticker is re-delivered with every batch), get
revised, and land late. The clean bar of a (symbol, time) is the row that
landed last; ties go to the greater close, then the greater volume, NULL lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import strip_csv, whole

# Field order of the struct whose maximum picks the winning row: struct ordering
# compares field by field with NULL lowest, which is exactly the tie rule.
WINNER_FIELDS = ["ingested_at", "close", "volume", "open", "high", "low"]


def standard_bars(minute_bars: DataFrame) -> DataFrame:
    """Every raw row in the standard schema, symbol from the file name, volume whole."""
    return minute_bars.select(
        strip_csv("file_name").alias("symbol"), "time", "open", "high", "low", "close",
        whole("volume").alias("volume"), "ingested_at")


def _winner() -> Column:
    return F.max(F.struct(*WINNER_FIELDS)).alias("_w")


def latest_rows(rows: DataFrame, keys: list[str] | None = None, extra: list[Column] | None = None) -> DataFrame:
    """One row per key: the latest-landed standard row under the tie rule.

    A single grouped aggregate; its partial half runs before the shuffle, so
    the many repeats of a hot ticker collapse where they are read.
    """
    keys = keys or ["symbol", "time"]
    agg = rows.groupBy(*keys).agg(_winner(), *(extra or []))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ["open", "high", "low", "close", "volume", "ingested_at"]],
                      *[F.col(e) for e in agg.columns if e not in keys and e != "_w"])


def clean_bars(minute_bars: DataFrame, with_ingested: bool = False) -> DataFrame:
    """Clean bars: (symbol, time, open, high, low, close, volume[, ingested_at])."""
    rows = standard_bars(minute_bars).where(F.col("time").isNotNull())
    clean = latest_rows(rows)
    cols = ["symbol", "time", "open", "high", "low", "close", "volume"]
    return clean.select(*cols, *(["ingested_at"] if with_ingested else []))


def dedupe_bars(minute_bars: DataFrame) -> DataFrame:
    """Clean bars with their landing time and the number of raw copies seen."""
    rows = standard_bars(minute_bars).where(F.col("time").isNotNull())
    return latest_rows(rows, extra=[F.count(F.lit(1)).alias("copies")]) \
        .select("symbol", "time", "open", "high", "low", "close", "volume", "ingested_at", "copies")


def bar_versions(minute_bars: DataFrame) -> DataFrame:
    """Each bar's successive values: (symbol, time, version, prices, volume, valid_from, valid_to).

    A delivery that repeats the values before it is no new version; the last
    version has no ``valid_to``. Of rows that landed together, the one that
    the clean bar would take counts.
    """
    values = ["close", "volume", "open", "high", "low"]
    landed = standard_bars(minute_bars).where(F.col("time").isNotNull()) \
        .groupBy("symbol", "time", "ingested_at").agg(F.max(F.struct(*values)).alias("_v"))
    w = Window.partitionBy("symbol", "time").orderBy("ingested_at")
    changed = landed.withColumn("_before", F.lag("_v").over(w)).where(~F.col("_v").eqNullSafe(F.col("_before")))
    return changed.select(
        "symbol", "time", F.row_number().over(w).alias("version"), *[F.col(f"_v.{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]],
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(w).alias("valid_to"))


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert of clean bars: per (symbol, time) the later-landed row wins, same tie rule.

    Both sides carry ingested_at; the result is what cleaning both sets of raw
    rows together would give, so merging the same batch twice changes nothing.
    """
    cols = ["symbol", "time", "open", "high", "low", "close", "volume", "ingested_at"]
    return latest_rows(current.select(*cols).unionByName(incoming.select(*cols))).select(*cols)


def winning_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming clean rows that would change ``current``: new keys, or rows beating the stored one.

    A repeat of a stored row (same landing time and values) does not win, so
    re-delivered history leaves the stored partitions alone.
    """
    stored = current.select("symbol", "time", F.struct(*WINNER_FIELDS).alias("_cur"))
    joined = incoming.join(stored, ["symbol", "time"], "left")
    return joined.where(F.col("_cur").isNull() | (F.struct(*WINNER_FIELDS) > F.col("_cur"))).drop("_cur")
