"""Reconciling the sources: manifest vs series rows vs company list, files vs dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import strip_csv
from tickline.sources.manifest import manifest_entries


def manifest_reconcile(manifest: DataFrame, minute_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """For each ticker in any source: manifest entries, raw bar rows, and whether it is listed.

    The three sources are tagged and unioned, then one grouped aggregate counts
    them; no outer joins are needed. Listed share classes are dotted, so dots
    become underscores to match file names.
    """
    m = manifest_entries(manifest).select("symbol", F.lit(1).alias("_m"), F.lit(0).alias("_b"), F.lit(False).alias("_l"))
    b = minute_bars.select(strip_csv("file_name").alias("symbol"), F.lit(0).alias("_m"), F.lit(1).alias("_b"),
                           F.lit(False).alias("_l"))
    ls = listings.select(F.regexp_replace("symbol", r"\.", "_").alias("symbol"), F.lit(0).alias("_m"),
                         F.lit(0).alias("_b"), F.lit(True).alias("_l"))
    u = m.unionByName(b).unionByName(ls)
    return u.groupBy("symbol").agg(
        F.sum("_m").cast("bigint").alias("manifest_entries"), F.sum("_b").cast("bigint").alias("bar_rows"),
        F.bool_or("_l").alias("listed"))


def latest_dump_rows(parsed: DataFrame) -> DataFrame:
    """Per (symbol, time) of the dump, the line with the greatest line_no."""
    values = ["open", "high", "low", "close", "volume"]
    last = parsed.where(F.col("time").isNotNull()).groupBy("symbol", "time").agg(F.max_by(F.struct(*values), "line_no").alias("_last"))
    return last.select("symbol", "time", "_last.*")


def compare_sources(file_bars: DataFrame, dump_rows: DataFrame) -> DataFrame:
    """Closes for the same ticker and minute in the series files and in the dump.

    Only keys found on both sides are compared. Both sides are already grouped on
    (symbol, time), so the join reuses that partitioning.
    """
    f = file_bars.select("symbol", "time", F.col("close").alias("file_close"))
    d = dump_rows.select("symbol", "time", F.col("close").alias("dump_close"))
    j = f.join(d, ["symbol", "time"])
    same = F.coalesce(F.col("file_close") == F.col("dump_close"), F.lit(False))
    return j.select("symbol", "time", "file_close", "dump_close", same.alias("same"))
