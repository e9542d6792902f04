"""Tables shared by the corpus operators: landed inputs and intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.session import checkpoint_root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the stored table.

    Later steps read the stored rows, so a lost executor costs a reread instead
    of the work above, and values drawn from partition order stay fixed.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = 400_000, weight: Column | None = None) -> DataFrame:
    """A stored table of short rows, marked for a broadcast join if it has at most ``max_rows``; else it is joined by shuffle.

    Rows that hold arrays count as often as ``weight`` says.
    """
    rows = table.count() if weight is None else table.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    return F.broadcast(table) if rows <= max_rows else table
