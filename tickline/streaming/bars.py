"""Streaming jobs over landed series rows (minute_bars as they land).

Rows land in ingested_at order, in files. Each job reads the landing folder as
a stream with a checkpoint, so a restart resumes where the last committed
micro-batch ended. Sinks are either Spark's exactly-once file sink, or a
``foreachBatch`` upsert whose merge is idempotent, so replaying a micro-batch
after a failure changes nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickline import schema
from tickline.functions.columns import bar_return, strip_csv
from tickline.operators import align, clean
from tickline.session import checkpoint_root
from tickline.sources import sinks
from tickline.streaming.common import checkpoint_path, landing_stream, start

UPSERT_BARS_SCHEMA = T.StructType(schema.BARS.fields[:] + [T.StructField("ingested_at", T.TimestampNTZType()),
                                                           T.StructField("date", T.DateType())])
UPSERT_COLUMNS = ["symbol", "time", "open", "high", "low", "close", "volume", "ingested_at"]


PARTITIONS = ("date",)  # with the symbol too, a batch would write as many folders as it has tickers and dates


def returns_log(spark: SparkSession, landing: str, out: str, trigger: dict | None = None,
                files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the open-to-close return of every landed row with a time to dataset ``returns_log``."""
    rows = landing_stream(spark, landing, "minute_bars", files_per_trigger).where(F.col("time").isNotNull())
    result = rows.select(strip_csv("file_name").alias("symbol"), "time", "ingested_at", bar_return().alias("returns"))
    writer = result.writeStream.format("parquet").outputMode("append") \
                   .option("checkpointLocation", checkpoint_path(out, "returns_log")) \
                   .option("path", sinks.dataset_path(out, "returns_log"))
    return start(writer, trigger)


def dedupe_log(spark: SparkSession, landing: str, out: str, trigger: dict | None = None,
               files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each landed row the first time it is seen, to dataset ``bars_dedup``.

    Exact repeats (every column equal, NULL equal to NULL) are dropped at any
    distance; revisions differ in some column and pass. The seen rows live in
    the checkpointed state store, so a restart does not let one through again.
    """
    raw = landing_stream(spark, landing, "minute_bars", files_per_trigger).where(F.col("time").isNotNull())
    # Rows are compared as they landed, before any column is derived from them.
    result = clean.standard_bars(raw.dropDuplicates(schema.MINUTE_BARS.fieldNames()))
    writer = result.writeStream.format("parquet").outputMode("append") \
                   .option("checkpointLocation", checkpoint_path(out, "bars_dedup")) \
                   .option("path", sinks.dataset_path(out, "bars_dedup"))
    return start(writer, trigger)


def stored_bars(spark: SparkSession, out: str, name: str, dates: list) -> DataFrame:
    """The upserted bars of some calendar dates, with their ``date``; no other partition is opened."""
    path = sinks.dataset_path(out, name)
    stored = spark.read.schema(UPSERT_BARS_SCHEMA).parquet(path) if sinks.exists(spark, path) else spark.createDataFrame([], UPSERT_BARS_SCHEMA)
    return stored.where(F.col("date").isin(dates) if dates else F.lit(False))


def dates_of(column: DataFrame) -> list:
    return sorted(r[0] for r in column.distinct().collect())  # calendar dates of one micro-batch


def read_upserted_bars(spark: SparkSession, out: str, name: str = "bars") -> DataFrame:
    path = sinks.dataset_path(out, name)
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], UPSERT_BARS_SCHEMA).select(*UPSERT_COLUMNS)
    return spark.read.schema(UPSERT_BARS_SCHEMA).parquet(path).select(*UPSERT_COLUMNS)


def upsert_bars(spark: SparkSession, incoming: DataFrame, out: str, name: str = "bars") -> None:
    """Merge clean rows (with ingested_at) into dataset ``name``, partitioned by date and sorted by symbol and time.

    Only dates on which an incoming row beats the stored one are rewritten; repeats of
    stored rows change nothing. New partitions are written whole before they take the
    old ones' place, so a stop loses no row.
    """
    checkpoint_root(spark)
    sinks.finish_replacing(spark, out, name, UPSERT_BARS_SCHEMA, PARTITIONS)
    incoming = incoming.withColumn("date", F.to_date("time"))
    current = stored_bars(spark, out, name, dates_of(incoming.select("date")))
    winners = clean.winning_rows(current, incoming).checkpoint()
    changed = dates_of(winners.select("date"))
    merged = clean.merge_latest(stored_bars(spark, out, name, changed), winners).withColumn("date", F.to_date("time"))
    if changed:
        sinks.replace_partitions(merged.select(UPSERT_BARS_SCHEMA.fieldNames()), out, name, PARTITIONS, ("symbol", "time"))


def ingest_upserts(spark: SparkSession, landing: str, out: str, trigger: dict | None = None,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep dataset ``bars`` current: upsert every landed row by (symbol, time).

    The later-landed row wins (then the greater close, then volume), so the
    dataset always equals the clean bars of everything landed so far. Rows
    without a time are written per micro-batch to ``rejected_rows``.
    """
    raw = landing_stream(spark, landing, "minute_bars", files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = clean.standard_bars(batch)
        rejected = rows.where(F.col("time").isNull()).withColumn("batch_id", F.lit(batch_id))
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
                .parquet(sinks.dataset_path(out, "rejected_rows"))
        incoming = clean.latest_rows(rows.where(F.col("time").isNotNull())).select(*UPSERT_COLUMNS)
        upsert_bars(spark, incoming, out)

    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path(out, "bars"))
    return start(writer, trigger)


LATEST_FIELDS = ["time", "ingested_at", "close", "volume", "open", "high", "low"]


def latest_bar(spark: SparkSession, landing: str, out: str, trigger: dict | None = None,
               files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain each ticker's latest bar by bar time in dataset ``latest_bars``.

    A streaming aggregate keeps, per ticker, the greatest (time, ingested_at,
    close, volume) seen; its state is checkpointed. Each micro-batch's updated
    tickers replace their partitions.
    """
    rows = clean.standard_bars(landing_stream(spark, landing, "minute_bars", files_per_trigger)).where(F.col("time").isNotNull())
    latest = rows.groupBy("symbol").agg(F.max(F.struct(*LATEST_FIELDS)).alias("_w"))
    result = latest.select("symbol", *[F.col(f"_w.{c}").alias(c) for c in
                                       ["time", "open", "high", "low", "close", "volume", "ingested_at"]])

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol") \
             .parquet(sinks.dataset_path(out, "latest_bars"))

    writer = result.writeStream.outputMode("update").foreachBatch(replace) \
                   .option("checkpointLocation", checkpoint_path(out, "latest_bars"))
    return start(writer, trigger)


LATEST_SCHEMA = T.StructType([T.StructField("time", T.TimestampNTZType()), T.StructField("open", T.DoubleType()),
                              T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
                              T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
                              T.StructField("ingested_at", T.TimestampNTZType()), T.StructField("symbol", T.StringType())])


def read_latest_bars(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.schema(LATEST_SCHEMA).parquet(sinks.dataset_path(out, "latest_bars"))
    return df.select("symbol", "time", "open", "high", "low", "close", "volume", "ingested_at")


WINDOW_MINUTES = 5
ALLOWANCE_MINUTES = 10


def _windowed(rows: DataFrame) -> DataFrame:
    w = F.window("time", f"{WINDOW_MINUTES} minutes")
    return rows.withColumn("window_start", w.start.cast("timestamp_ntz")) \
               .withColumn("window_end", w.end.cast("timestamp_ntz"))


def _counted(rows: DataFrame):
    return F.col("ingested_at") <= F.col("window_end") + F.expr(f"INTERVAL {ALLOWANCE_MINUTES} MINUTES")


def window_volume(spark: SparkSession, landing: str, out: str, trigger: dict | None = None,
                  files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Five-minute bars and volume per ticker, leaving out rows that land too late.

    A row counts in its window only if it landed at most ten minutes after
    the window ended, which its own landing time decides, so the result does not
    depend on how rows fall into batches. Every micro-batch stores its partial
    sums under its batch id; a replayed batch replaces its own. Read the windows
    with ``read_window_volume``. Late rows are logged by a second query to
    ``late_rows``.
    """
    rows = landing_stream(spark, landing, "minute_bars", files_per_trigger).where(F.col("time").isNotNull())
    rows = _windowed(clean.standard_bars(rows))
    path = sinks.dataset_path(out, "window_volume")

    def add_up(batch: DataFrame, batch_id: int) -> None:
        counted = _counted(batch)
        parts = batch.groupBy("symbol", "window_start").agg(
            F.count_if(counted).alias("bars"), F.sum(F.when(counted, F.col("volume"))).cast("bigint").alias("volume"),
            F.max("ingested_at").alias("landed_until"))
        parts.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
             .partitionBy("batch").parquet(path)

    q1 = start(rows.writeStream.foreachBatch(add_up).option("checkpointLocation", checkpoint_path(out, "window_volume")), trigger)
    late = rows.where(~_counted(rows)).select("symbol", "time", "ingested_at", "window_start")
    q2 = start(late.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint_path(out, "late_rows"))
               .option("path", sinks.dataset_path(out, "late_rows")), trigger)
    return [q1, q2]


def read_window_volume(spark: SparkSession, out: str, final_only: bool = False) -> DataFrame:
    """(symbol, window_start, bars, volume), each window once.

    With ``final_only``, windows to which a row may still be added are left out:
    those whose allowance has not passed by the latest landing time.
    """
    parts = spark.read.schema("symbol string, window_start timestamp_ntz, bars bigint, volume bigint, landed_until timestamp_ntz") \
                 .parquet(sinks.dataset_path(out, "window_volume"))
    windows = parts.groupBy("symbol", "window_start").agg(F.sum("bars").alias("bars"), F.sum("volume").alias("volume")).where("bars > 0")
    if final_only:
        latest = parts.agg(F.max("landed_until")).first()[0]
        wait = F.expr(f"INTERVAL {WINDOW_MINUTES + ALLOWANCE_MINUTES} MINUTES")
        windows = windows.where(F.col("window_start") + wait < F.lit(latest))
    return windows


ALIGNED_SCHEMA = T.StructType([T.StructField("time", T.TimestampNTZType()), T.StructField("symbol", T.StringType()),
                               T.StructField("bar_time", T.TimestampNTZType()), T.StructField("returns", T.DoubleType()),
                               T.StructField("date", T.DateType())])


def alignment(spark: SparkSession, landing: str, out: str, reference_symbol: str,
              tolerance_seconds: int = 120, trigger: dict | None = None,
              files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep dataset ``aligned`` equal to the alignment of all bars landed so far.

    Each micro-batch upserts its rows into ``bars`` (partitioned by
    date), then recomputes the alignment only for the timeline dates whose
    matches its bars can change (a bar at time b serves timeline times in
    [b - tolerance, b]), and replaces those date partitions. A batch that stopped
    between the two writes is completed when it is replayed.
    """
    raw = landing_stream(spark, landing, "minute_bars", files_per_trigger)
    lag = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = clean.standard_bars(batch).where(F.col("time").isNotNull())
        incoming = clean.latest_rows(rows).select(*UPSERT_COLUMNS)
        upsert_bars(spark, incoming, out)
        # The dates follow from the batch alone: if a replay finds its bars stored already, it still aligns them.
        dates = dates_of(incoming.select(F.explode(F.array(F.to_date("time"), F.to_date(F.col("time") - lag)))))
        # Bars that can serve timeline times on those dates: the dates themselves and, for
        # times just before midnight, the first minutes of the next date.
        bars = stored_bars(spark, out, "bars", sorted({*dates, *(d + timedelta(days=1) for d in dates)})).select(*UPSERT_COLUMNS)
        timeline = align.reference_timeline(bars, reference_symbol).where(F.to_date("time").isin(dates) if dates else F.lit(False))
        returns = bars.select("symbol", "time", bar_return().alias("returns"))
        aligned = align.align_returns(timeline, returns, tolerance_seconds).withColumn("date", F.to_date("time"))
        checkpoint_root(spark)
        aligned = aligned.checkpoint()
        sinks.publish_table(aligned, out, "aligned", ("date",))  # sorts by date first: else every task writes a file for each date

    writer = raw.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_path(out, "aligned"))
    return start(writer, trigger)


def read_aligned(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.schema(ALIGNED_SCHEMA).parquet(sinks.dataset_path(out, "aligned"))
    return df.select("time", "symbol", "bar_time", "returns")
