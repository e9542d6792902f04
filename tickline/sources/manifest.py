"""The manifest: the ordered, headerless list of per-ticker series files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.columns import strip_csv, trim_space
from tickline.operators.ordering import file_order, number_rows


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Non-blank entries, trimmed: (line_no, file_name, symbol)."""
    trimmed = manifest.select("line_no", trim_space("entry").alias("file_name"))
    return trimmed.where(F.col("file_name") != "") \
                  .withColumn("symbol", strip_csv("file_name"))


def read_manifest(manifest: DataFrame) -> DataFrame:
    """Entries in file order: (position, file_name, symbol), position 1-based by line_no."""
    entries = manifest_entries(manifest)
    return number_rows(entries, ["line_no"], split="line_no").select("position", "file_name", "symbol")


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless manifest text file into (line_no, entry), keeping file order.

    The order comes from each line's byte offset in its file, which Spark's
    text scan exposes through the file metadata and a per-split row id.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("entry"))
    return file_order(raw).select("line_no", "entry")


def first_entries(manifest: DataFrame, n: int) -> DataFrame:
    """The first ``n`` non-blank entries in file order: (position, file_name, symbol).

    A file listed twice counts each time. This is a top-k, planned as a
    per-partition top-n followed by one small merge.
    """
    top = manifest_entries(manifest).orderBy("line_no").limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy("line_no")).cast("bigint")) \
              .select("position", "file_name", "symbol")


def reference_entry(manifest: DataFrame) -> tuple[str, str] | None:
    """(file_name, symbol) of the first non-blank entry: the reference ticker.

    One row comes back to the driver, so scans of the bars can filter on the
    name and have the filter pushed into the parquet reader.
    """
    row = manifest_entries(manifest).orderBy("line_no").select("file_name", "symbol").first()
    return (row["file_name"], row["symbol"]) if row else None


def listed_files(manifest: DataFrame) -> DataFrame:
    """Distinct trimmed file names of the manifest."""
    return manifest_entries(manifest).select("file_name").distinct()
