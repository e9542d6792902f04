"""Whole versions of the published bars and returns, switched for all readers at once.

A new version is written beside the current one. Readers use the highest version
that has a mark in the folder ``_published``; creating that small file is the switch. A stop before
it leaves the earlier version in use, whole; the next run writes the unfinished version anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline import schema
from tickline.operators import clean, series
from tickline.sources import sinks

DATASETS = {"bars": schema.BARS, "returns": schema.table("symbol string, time timestamp_ntz, returns double")}


def published_versions(spark: SparkSession, out: str) -> list[int]:
    """Numbers of the versions that readers were given, oldest first."""
    marks = f"{out}/_published"
    return sorted(int(name) for name in sinks.file_names(spark, marks)) if sinks.exists(spark, marks) else []


def read_version(spark: SparkSession, out: str, version: int | None = None) -> dict[str, DataFrame]:
    """All datasets of one version, by default the current one. Asking once keeps bars and returns together."""
    version = version or published_versions(spark, out)[-1]
    return {name: sinks.read_published(spark, f"{out}/version-{version}", name, columns) for name, columns in DATASETS.items()}


def publish_version(spark: SparkSession, out: str, minute_bars: DataFrame) -> int:
    """Build bars and returns from raw rows as the next version, then give readers both; returns its number."""
    version = max(published_versions(spark, out), default=0) + 1
    folder = f"{out}/version-{version}"
    for name in DATASETS:
        spark.createDataFrame([], DATASETS[name]).write.mode("overwrite").option("partitionOverwriteMode", "static") \
             .partitionBy("symbol").parquet(f"{folder}/{name}")
    sinks.publish_table(clean.clean_bars(minute_bars), folder, "bars")
    sinks.publish_table(series.bar_returns(sinks.read_published(spark, folder, "bars", schema.BARS)), folder, "returns")
    sinks.create_file(spark, f"{out}/_published/{version}")
    return version


def version_report(spark: SparkSession, out: str) -> DataFrame:
    """(version, symbol, current, bars, returns, last_time, last_close) of every published version, from what is stored."""
    versions, report = published_versions(spark, out), None
    for v in versions:
        stored = read_version(spark, out, v)
        bars = stored["bars"].groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.max(F.struct("time", "close")).alias("last"))
        returns = stored["returns"].groupBy("symbol").agg(F.count("returns").alias("returns"))
        own = bars.join(returns, "symbol", "left").select(
            F.lit(v).alias("version"), "symbol", F.lit(v == versions[-1]).alias("current"), "bars", F.coalesce("returns", F.lit(0)).alias("returns"),
            F.col("last.time").alias("last_time"), F.col("last.close").alias("last_close"))
        report = own if report is None else report.unionByName(own)
    return report
