"""Published bars kept up to date with a folder of series files, of which only new and changed ones are read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline import schema
from tickline.plans.maintenance import clear_partitions
from tickline.session import checkpoint_root
from tickline.sources import bar_files, sinks

FILES = schema.table("file_name string, size bigint, modified bigint, bars bigint, added bigint, revised bigint, status string, run string")
REPORT = ["file_name", "status", "bars", "added", "revised"]


def files_read(spark: SparkSession, out: str) -> DataFrame:
    """The latest record of every series file that was read: its size, time of change and bars then."""
    path = sinks.dataset_path(out, "series_files")
    records = spark.read.schema(FILES).parquet(path) if sinks.exists(spark, path) else spark.createDataFrame([], FILES)
    latest = records.groupBy("file_name").agg(F.max_by(F.struct(*FILES.fieldNames()), "modified").alias("r"))
    return latest.select("r.*")


def sync_series_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Read the series files whose size or time of change isn't on record, and publish their bars by symbol.

    Returns a row for each file in the folder: how many bars it has, how many were ``added``
    (a new time) or ``revised`` (another value) by this run, and its status: new, changed or unchanged. A file that
    holds a time twice keeps the greatest close. Files are recorded last, so a run after a stop reads them again.
    """
    checkpoint_root(spark)
    there = spark.createDataFrame([f for f in sinks.file_states(spark, folder) if f[0].endswith(".csv")],
                                  "file_name string, size bigint, modified bigint")  # one short row a file
    known = files_read(spark, out)
    new = there.join(known.select("file_name", "size", "modified"), ["file_name", "size", "modified"], "left_anti")
    names = sorted(r["file_name"] for r in new.collect())
    before = known.select("file_name", F.col("bars").alias("had"))
    if names:
        values = ["close", "volume", "open", "high", "low"]
        bars = bar_files.read_series_folder(spark, folder, names).where(F.col("time").isNotNull()) \
                        .groupBy("symbol", "time").agg(F.max(F.struct(*values)).alias("v"))
        symbols, path = [n.removesuffix(".csv") for n in names], sinks.dataset_path(out, "bars")
        old = spark.read.schema(schema.BARS).parquet(path).where(F.col("symbol").isin(symbols)) if sinks.exists(spark, path) \
            else spark.createDataFrame([], schema.BARS)
        joined = bars.join(old.select("symbol", "time", F.struct(*values).alias("old")), ["symbol", "time"], "left").checkpoint()
        counts = joined.groupBy(F.concat("symbol", F.lit(".csv")).alias("file_name")).agg(
            F.count(F.lit(1)).alias("bars"), F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("old").isNotNull() & ~F.col("v").eqNullSafe(F.col("old"))).alias("revised"))
        status = F.when(F.col("had").isNull(), "new").when(F.col("added") + F.col("revised") > 0, "changed").otherwise("unchanged")
        read = new.join(counts, "file_name", "left").fillna(0, ["bars", "added", "revised"]).join(before, "file_name", "left") \
                  .withColumn("status", status).withColumn("run", F.lit(uuid.uuid4().hex)).select(FILES.fieldNames()).checkpoint()
        sinks.publish_table(joined.select("symbol", "time", "v.*").select(schema.BAR_COLUMNS), out, "bars")
        clear_partitions(spark, path, schema.BARS, [r["file_name"].removesuffix(".csv") for r in read.where("bars = 0").collect()])
        read.write.mode("append").parquet(sinks.dataset_path(out, "series_files"))
    else:
        read = spark.createDataFrame([], FILES)
    same = there.join(known.select("file_name", "bars"), "file_name").join(read, "file_name", "left_anti") \
                .select("file_name", F.lit("unchanged").alias("status"), "bars", F.lit(0).cast("bigint").alias("added"), F.lit(0).cast("bigint").alias("revised"))
    return read.select(REPORT).unionByName(same)
