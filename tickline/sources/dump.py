"""The bulk text dump: many tickers in one comma-separated text, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.columns import parse_datetime, parse_double, parse_whole
from tickline.operators.ordering import file_order, nth_smallest

DUMP_FIELDS = 8  # ticker, date, open, high, low, close, volume, flag

PARSED_COLUMNS = ["line_no", "symbol", "time", "open", "high", "low", "close", "volume"]


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """A dump text file as (line_no, line), line_no following file order."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    return file_order(raw).select("line_no", "line")


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but the header, which is the line with the least line_no.

    The header's line number is a scalar subquery, so no join is planned.
    """
    header = lines.select(F.min("line_no")).scalar()
    return lines.where(F.col("line_no") > header)


def skip_lines(lines: DataFrame, n: int) -> DataFrame:
    """Drop the first ``n`` lines in line_no order: the last one's number is found first, then it is a plain filter."""
    if n <= 0:
        return lines
    last = nth_smallest(lines, "line_no", n)
    return lines.where(F.lit(False) if last is None else F.col("line_no") > last)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the comma-separated fields and whether the line is junk."""
    fields = F.split(F.col("line"), ",", -1)
    with_fields = lines.withColumn("_f", fields)
    junk = (F.size("_f") < DUMP_FIELDS) | (F.trim(F.get("_f", 0)) == "")
    return with_fields.withColumn("junk", junk)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed bar rows of non-junk lines; fields after the volume are dropped."""
    split = split_fields(lines).where(~F.col("junk"))
    f = F.col("_f")
    return split.select(
        "line_no",
        F.upper(F.trim(F.get(f, 0))).alias("symbol"),
        parse_datetime(F.get(f, 1)).alias("time"),
        parse_double(F.get(f, 2)).alias("open"),
        parse_double(F.get(f, 3)).alias("high"),
        parse_double(F.get(f, 4)).alias("low"),
        parse_double(F.get(f, 5)).alias("close"),
        parse_whole(F.get(f, 6)).alias("volume"))


def parse_dump(lines: DataFrame, skip: int = 0) -> DataFrame:
    """Scan the dump into typed rows: skip the header and ``skip`` data lines, then parse."""
    return parse_lines(skip_lines(data_lines(lines), skip))


def junk_lines(lines: DataFrame) -> DataFrame:
    """The data lines that give no row."""
    return split_fields(data_lines(lines)).where(F.col("junk")).select("line_no", "line")


def list_symbols(parsed: DataFrame) -> DataFrame:
    """Distinct tickers of the dump, the series file each would go to, and their line count."""
    return parsed.groupBy("symbol").agg(F.count(F.lit(1)).alias("lines")) \
                 .select("symbol", F.concat("symbol", F.lit(".csv")).alias("file_name"), "lines")


def read_dump(spark: SparkSession, path: str, skip: int = 0) -> DataFrame:
    """Read a dump text file and parse it: header skipped, then ``skip`` data lines, then typed rows."""
    return parse_dump(read_dump_text(spark, path), skip)
