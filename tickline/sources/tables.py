"""Reading the landed tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickline import schema


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table from a folder of parquet tables, under its fixed schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of files, oldest file first."""
    reader = spark.readStream.schema(schema.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
