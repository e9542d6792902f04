"""Maintenance of a published bars dataset: republishing, late-row upserts, resumable ingest.

The dataset is parquet partitioned by symbol. Every change replaces whole
symbol partitions through Spark's partition overwrite and leaves all other
partitions' files untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline import schema
from tickline.functions.columns import strip_csv
from tickline.operators import clean
from tickline.plans.market import ticker_rows
from tickline.session import checkpoint_root, run_folder
from tickline.sources import sinks
from tickline.sources.manifest import listed_files

BARS_WITH_LANDING = T.StructType(schema.BARS.fields[:] + [T.StructField("ingested_at", T.TimestampNTZType())])
LEDGER_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("run_id", T.StringType()),
                              T.StructField("rows", T.LongType())])


def _ddl(struct: T.StructType, partition: str) -> str:
    fields = [f for f in struct.fields if f.name != partition] + [struct[partition]]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def clear_partitions(spark: SparkSession, path: str, struct: T.StructType, symbols: list[str]) -> None:
    """Empty the given symbol partitions of a dataset through a static partition overwrite.

    An overwrite of a partition with no rows is how Spark removes a
    partition's data; the dataset is exposed as a temporary external table for it.
    """
    if not symbols:
        return
    table = f"tickline_clear_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in struct.fields if f.name != "symbol"]
    spark.sql(f"CREATE TABLE {table} ({_ddl(struct, 'symbol')}) USING parquet PARTITIONED BY (symbol) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"MSCK REPAIR TABLE {table}")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for s in symbols:
            literal = s.replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (symbol = '{literal}') SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def republish_symbols(spark: SparkSession, out: str, fresh_rows: DataFrame, symbols: list[str]) -> DataFrame:
    """Replace the published bars of ``symbols`` with the clean bars of ``fresh_rows``.

    Every other symbol keeps exactly its files. A chosen symbol without fresh
    rows ends with no rows. Returns the whole dataset afterwards.
    """
    chosen = sorted(set(symbols))
    bars = clean.clean_bars(ticker_rows(fresh_rows, chosen))
    sinks.publish_table(bars, out, "bars")
    written = {r["symbol"] for r in bars.select("symbol").distinct().collect()}  # at most len(symbols) rows
    clear_partitions(spark, sinks.dataset_path(out, "bars"), schema.BARS, [s for s in chosen if s not in written])
    return sinks.read_published(spark, out, "bars", schema.BARS)


def upsert_late_bars(spark: SparkSession, out: str, batch_rows: DataFrame) -> DataFrame:
    """Merge newly landed raw rows into published ``bars`` (which keep their ingested_at).

    New (symbol, time) keys are inserted; an existing bar is replaced when the
    new row landed later (ties to the greater close, then volume). Only the
    partitions of symbols in the batch are read, only those where a row wins
    are rewritten, and merging the same batch again changes nothing.
    """
    checkpoint_root(spark)
    incoming = clean.clean_bars(batch_rows, with_ingested=True)
    touched = incoming.select("symbol").distinct()
    path = sinks.dataset_path(out, "bars")
    if sinks.exists(spark, path):
        current = sinks.read_published(spark, out, "bars", BARS_WITH_LANDING).join(touched, "symbol", "left_semi")
        winners = clean.winning_rows(current, incoming).checkpoint()
        changed = winners.select("symbol").distinct()
        merged = clean.merge_latest(current.join(changed, "symbol", "left_semi"), winners)
    else:
        merged = incoming
    sinks.publish_table(merged.checkpoint(), out, "bars")
    return sinks.read_published(spark, out, "bars", BARS_WITH_LANDING)


def completed_symbols(spark: SparkSession, out: str) -> DataFrame:
    path = sinks.dataset_path(out, "ingest_ledger")
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def record_completed(spark: SparkSession, out: str, done: DataFrame, run_id: str) -> None:
    """Append finished symbols to the ledger; a symbol is complete once its ledger row exists."""
    done.select("symbol", F.lit(run_id).alias("run_id"), "rows").write.mode("append") \
        .parquet(sinks.dataset_path(out, "ingest_ledger"))


def resume_bar_ingest(spark: SparkSession, minute_bars: DataFrame, manifest: DataFrame, out: str,
                      symbols_per_round: int = 64) -> DataFrame:
    """Ingest listed series rows into ``bars``, writing only symbols the ledger lacks.

    The raw rows of the missing symbols are read once and their clean bars staged.
    Then, round by round, a group of symbols is published from there (replacing any
    half-written partition) and recorded in the ledger. A stop between rounds loses
    nothing; a rerun with nothing missing writes nothing. The staged copy is removed.
    """
    run_id = uuid.uuid4().hex[:12]
    done = completed_symbols(spark, out).select("symbol").distinct()
    missing = listed_files(manifest).withColumn("symbol", strip_csv("file_name")).join(done, "symbol", "left_anti")
    if not missing.isEmpty():
        staging = run_folder(spark, "ingest-staging")
        try:
            bars = clean.clean_bars(minute_bars.join(missing.select("file_name"), "file_name", "left_semi"))
            sinks.publish_table(bars, staging, "bars")
            staged = sinks.read_published(spark, staging, "bars", schema.BARS)
            pending = sorted(r["symbol"] for r in staged.select("symbol").distinct().collect())  # at most the listed symbols
            empty = missing.select("symbol").distinct().join(staged.select("symbol").distinct(), "symbol", "left_anti")
            record_completed(spark, out, empty.withColumn("rows", F.lit(0).cast("bigint")), run_id)  # listed files without rows
            for i in range(0, len(pending), symbols_per_round):
                part = staged.where(F.col("symbol").isin(pending[i:i + symbols_per_round]))
                sinks.publish_table(part, out, "bars")
                record_completed(spark, out, part.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")), run_id)
        finally:
            sinks.remove_own_folder(spark, staging)
    return sinks.read_published(spark, out, "bars", schema.BARS)
