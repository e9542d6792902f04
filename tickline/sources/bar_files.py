"""Per-ticker series files: one CSV per ticker, the ticker only in the file name.

Two header dialects exist: plain (date, open, high, low, close, volume) and
numbered (date, 1. open, 2. high, 3. low, 4. close, 5. volume). Each is read
under its own header names with the header checked against the schema, since
a CSV schema otherwise binds by position and a reordered file would silently
swap prices.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline import schema
from tickline.functions.columns import parse_double, parse_whole, strip_csv
from tickline.operators.series import normalize_columns
from tickline.sources.manifest import listed_files

_PRICE_NAMES = {
    "plain": ["open", "high", "low", "close", "volume"],
    "numbered": ["1. open", "2. high", "3. low", "4. close", "5. volume"],
}


def dialect_schema(dialect: str) -> T.StructType:
    names = _PRICE_NAMES[dialect]
    return T.StructType([T.StructField("date", T.StringType())]
                        + [T.StructField(n, T.DoubleType()) for n in names])


def read_bars(spark: SparkSession, root: str, files: list[str] | DataFrame | None = None,
              dialect: str = "plain") -> DataFrame:
    """Scan series files under ``root`` into (symbol, time, open, high, low, close, volume).

    ``files`` is a list of file names, a manifest (line_no, entry) whose
    trimmed entries name the files, or None for every ``*.csv`` in ``root``.
    One scan covers every file; the symbol comes from each row's file name. A
    listed file that does not exist is an error. A bare date becomes midnight.
    """
    if files is None:
        paths = [os.path.join(root, "*.csv")]
    else:
        if isinstance(files, DataFrame):
            # One name per listed file: a manifest-sized list.
            files = sorted(r["file_name"] for r in listed_files(files).collect())
        paths = [os.path.join(root, f) for f in files]
    raw = spark.read.schema(dialect_schema(dialect)).option("header", True) \
               .option("enforceSchema", False).option("mode", "PERMISSIVE").csv(paths)
    df = normalize_columns(raw.withColumn("_file", F.col("_metadata.file_name")))
    return df.select(
        strip_csv("_file").alias("symbol"),
        F.trim("time").try_cast("timestamp_ntz").alias("time"),
        "open", "high", "low", "close", F.col("volume").cast("bigint").alias("volume"))


def read_series_folder(spark: SparkSession, root: str, files: list[str]) -> DataFrame:
    """Scan the named files of a folder, in either header dialect, into standard bars, one row per line.

    Both dialects name the same columns in the same order. A file with any other
    header stops the job, since its prices could be in other places.
    """
    names = ["date", *_PRICE_NAMES["plain"]]
    if not files:
        return spark.createDataFrame([], schema.BARS)
    raw = spark.read.schema(", ".join(f"{n} string" for n in names)).csv([os.path.join(root, f) for f in files])
    header = F.concat_ws(",", *names)
    known = header.isin([",".join(["date", *n]) for n in _PRICE_NAMES.values()])
    line = F.when(~F.col("date").eqNullSafe(F.lit("date")), True).when(known, False) \
            .otherwise(F.raise_error(F.concat(F.lit("Unknown header: "), header)).cast("boolean"))
    return raw.withColumn("_file", F.col("_metadata.file_name")).where(line).select(
        strip_csv("_file").alias("symbol"), F.trim("date").try_cast("timestamp_ntz").alias("time"),
        *[parse_double(F.col(c)).alias(c) for c in schema.PRICE_COLUMNS], parse_whole(F.col("volume")).alias("volume"))


def write_bar_files(bars: DataFrame, path: str, dialect: str = "plain") -> str:
    """Write one CSV folder per ticker in the given header dialect, rows in time order."""
    names = dict(zip(["open", "high", "low", "close", "volume"], _PRICE_NAMES[dialect]))
    out = bars.select("symbol", F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("date"),
                      *[F.col(c).alias(n) for c, n in names.items()])
    out.repartitionByRange("symbol", "date").sortWithinPartitions("symbol", "date") \
       .write.mode("overwrite").partitionBy("symbol").option("header", True).csv(path)
    return path
