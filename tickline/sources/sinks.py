"""Published datasets: parquet folders partitioned by symbol.

Publishing replaces the partitions of the symbols being written and no other
(dynamic partition overwrite), so republishing one ticker leaves the rest
untouched and a rerun gives the same dataset, not a second copy.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def dataset_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def publish_table(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ("symbol",)) -> str:
    """Write ``df`` as dataset ``name``, replacing only the partitions it holds rows for.

    Rows are range-partitioned on the partition keys and time before writing,
    so a hot symbol is written by many tasks, each producing time-ordered files.
    Rows without a time are dealt by the keys' hash, which spares computing them twice to find ranges.
    """
    path = dataset_path(root, name)
    order = [c for c in ("time",) if c in df.columns]
    dealt = df.repartitionByRange(*partition_by, *order) if order else df.repartition(*partition_by)
    laid_out = dealt.sortWithinPartitions(*partition_by, *order)
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*partition_by).parquet(path)
    return path


def replace_partitions(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...], order: tuple[str, ...] = ()) -> None:
    """Replace the partitions of dataset ``name`` that ``df`` has rows for; ``df`` may read the dataset itself.

    The new partitions are first written whole beside the dataset and only then put
    in place, so a stop at any point loses no row: ``finish_replacing`` repeats an
    interrupted replacement.
    """
    spark, staged = df.sparkSession, f"{root}/_staged/{name}/{uuid.uuid4().hex}"
    df.repartitionByRange(*partition_by, *order).sortWithinPartitions(*partition_by, *order) \
      .write.partitionBy(*partition_by).parquet(f"{staged}/rows")
    _put_in_place(spark, staged, root, name, df.schema, partition_by)
    remove_own_folder(spark, staged)


def _put_in_place(spark: SparkSession, staged: str, root: str, name: str, schema: T.StructType, partition_by: tuple[str, ...]) -> None:
    spark.read.schema(schema).parquet(f"{staged}/rows").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
         .partitionBy(*partition_by).parquet(dataset_path(root, name))
    create_file(spark, f"{staged}/_done")


def finish_replacing(spark: SparkSession, root: str, name: str, schema: T.StructType, partition_by: tuple[str, ...]) -> None:
    """Put partitions in place that were written whole when ``replace_partitions`` was stopped."""
    fs, folder = _file_system(spark, f"{root}/_staged/{name}")
    for staged in [s.getPath().toString() for s in fs.listStatus(folder)] if fs.exists(folder) else []:
        if exists(spark, f"{staged}/rows/_SUCCESS") and not exists(spark, f"{staged}/_done"):
            _put_in_place(spark, staged, root, name, schema, partition_by)


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write a whole small dataset, replacing any earlier one."""
    path = dataset_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a published dataset under an explicit schema.

    The schema keeps partition values as strings, so a ticker such as '007'
    is not turned into the number 7.
    """
    df = spark.read.schema(schema).parquet(dataset_path(root, name))
    return df.select(*schema.fieldNames())


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files that stand directly in a folder."""
    fs, hpath = _file_system(spark, path)
    return {s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()}


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, size, time of change) of the files that stand directly in a folder."""
    fs, hpath = _file_system(spark, path)
    return [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath) if s.isFile()]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    fs, hpath = _file_system(spark, path)
    return fs.getContentSummary(hpath).getLength()


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, which other jobs see at once or not at all."""
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, False).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def split_by_symbol(df: DataFrame, path: str, order: tuple[str, ...] = ("time",),
                    time_format: str = "yyyy-MM-dd HH:mm:ss") -> str:
    """Write one CSV folder per ticker (``symbol=<T>``), with a header, rows in ``order``.

    Rows are range-partitioned on (symbol, order), so a large ticker is written
    by several tasks whose part files follow each other in order.
    """
    cols = [c for c in order if c in df.columns]
    df.repartitionByRange("symbol", *cols).sortWithinPartitions("symbol", *cols) \
      .write.mode("overwrite").partitionBy("symbol").option("header", True) \
      .option("timestampNTZFormat", time_format).csv(path)
    return path
