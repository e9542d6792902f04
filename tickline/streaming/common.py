"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickline.sources.tables import read_stream

AVAILABLE_NOW = {"availableNow": True}


def landing_stream(spark: SparkSession, landing: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed parquet files of ``table`` read as a stream, oldest file first.

    Each micro-batch takes all files that have landed, or at most ``files_per_trigger``.
    """
    return read_stream(spark, landing, table, files_per_trigger)


def checkpoint_path(out: str, name: str) -> str:
    return os.path.join(out, "_checkpoints", name)


def start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
