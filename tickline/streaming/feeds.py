"""Streaming jobs over the other landed feeds: lookups, quote-service responses, the bulk dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickline.functions.columns import ticker_key
from tickline.operators.lookup import known_flag
from tickline.session import checkpoint_root
from tickline.sources import dump, fetch, sinks
from tickline.streaming.common import checkpoint_path, landing_stream, start


def lookup_answers(spark: SparkSession, landing: str, manifest: DataFrame, out: str,
                   trigger: dict | None = None,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer every landed keystroke request: upper-cased symbol and whether it is a known ticker.

    A stream-static join against the manifest; the file sink with its
    checkpoint writes each request exactly once across restarts.
    """
    requests = landing_stream(spark, landing, "lookup_requests", files_per_trigger)
    typed = requests.select("request_id", "session_id", ticker_key("text").alias("symbol"))
    answers = known_flag(typed, manifest).select("request_id", "session_id", "symbol", "known")
    writer = answers.writeStream.format("parquet").outputMode("append") \
                    .option("checkpointLocation", checkpoint_path(out, "lookup_answers")) \
                    .option("path", sinks.dataset_path(out, "lookup_answers"))
    return start(writer, trigger)


FETCHED_SCHEMA = T.StructType([T.StructField("time", T.TimestampNTZType()),
                               *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close"]],
                               T.StructField("volume", T.LongType()), T.StructField("request_id", T.LongType()),
                               T.StructField("requested_at", T.TimestampNTZType()), T.StructField("line", T.IntegerType()),
                               T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())])


def read_fetched(spark: SparkSession, out: str) -> DataFrame:
    path = sinks.dataset_path(out, "fetched_bars")
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], FETCHED_SCHEMA)
    return spark.read.schema(FETCHED_SCHEMA).parquet(path)


def fetched_bars(spark: SparkSession, out: str) -> DataFrame:
    """The upserted bars with ``final``: the minute had ended when the winning response came."""
    df = read_fetched(spark, out)
    return df.select("symbol", "time", "open", "high", "low", "close", "volume", "request_id",
                     (F.col("requested_at") >= F.col("time") + F.expr("INTERVAL 1 MINUTE")).alias("final"))


def fetch_upserts(spark: SparkSession, landing: str, out: str, trigger: dict | None = None,
                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn landed responses into bars, upserting so the newest response per (symbol, time) wins.

    The dataset is partitioned by (symbol, date), so a micro-batch rewrites
    only the days its responses cover.

    Failed responses are written per micro-batch to ``fetch_failures``; a
    replayed micro-batch rewrites the same partitions with the same rows.
    """
    responses = landing_stream(spark, landing, "fetch_responses", files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fetch.failures(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
             .parquet(sinks.dataset_path(out, "fetch_failures"))
        checkpoint_root(spark)
        rows = fetch.response_bars(batch).where(F.col("time").isNotNull())
        cols = ["symbol", "time", "open", "high", "low", "close", "volume", "request_id", "requested_at", "line"]
        rows = rows.withColumn("date", F.to_date("time"))
        touched = rows.select("symbol", "date").distinct()
        current = read_fetched(spark, out).join(touched, ["symbol", "date"], "left_semi").select(*cols)
        both = current.unionByName(rows.select(*cols))
        win = F.max(F.struct("requested_at", "request_id", -F.col("line"), "line", "open", "high", "low", "close", "volume")).alias("_w")
        merged = both.groupBy("symbol", "time").agg(win).select(
            "symbol", "time", *[F.col(f"_w.{c}").alias(c) for c in
                                ["open", "high", "low", "close", "volume", "request_id", "requested_at", "line"]]) \
            .withColumn("date", F.to_date("time")).checkpoint()
        merged.repartitionByRange("symbol", "date", "time").sortWithinPartitions("symbol", "date", "time") \
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol", "date") \
              .parquet(sinks.dataset_path(out, "fetched_bars"))

    writer = responses.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path(out, "fetched_bars"))
    return start(writer, trigger)


HEADER_SCHEMA = T.StructType([T.StructField("header_line_no", T.LongType())])
SPLIT_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("time", T.TimestampNTZType()),
                             *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close"]],
                             T.StructField("volume", T.LongType()), T.StructField("symbol", T.StringType()),
                             T.StructField("batch_id", T.LongType())])
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def dump_split(spark: SparkSession, landing: str, out: str, trigger: dict | None = None,
               files_per_trigger: int | None = None) -> StreamingQuery:
    """Split the landed dump into per-ticker CSV folders as its lines arrive in order.

    Lines arrive in line order, so the header is the least line of the first
    micro-batch; its number is kept in ``_header`` beside the output. Each
    micro-batch writes its rows under ``series/symbol=<T>/batch_id=<n>``,
    replacing only its own folders, so a replay never writes a line twice.
    """
    lines = landing_stream(spark, landing, "dump_lines", files_per_trigger)
    header_path = sinks.dataset_path(out, "_header")

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(HEADER_SCHEMA).parquet(header_path).first() if sinks.exists(spark, header_path) else None
        if stored:  # a stop may have left the folder empty
            header = stored["header_line_no"]
        else:
            first = batch.select(F.min("line_no")).first()[0]
            if first is None:
                return
            spark.createDataFrame([(first,)], HEADER_SCHEMA).write.mode("overwrite").parquet(header_path)
            header = first
        data = batch.where(F.col("line_no") > F.lit(header))
        parsed = dump.parse_lines(data).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        junk = dump.split_fields(data).where(F.col("junk")).select("line_no", "line").withColumn("batch_id", F.lit(batch_id))
        junk.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(sinks.dataset_path(out, "dump_junk"))
        parsed.repartitionByRange("symbol", "time", "line_no").sortWithinPartitions("symbol", "time", "line_no") \
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
              .partitionBy("symbol", "batch_id").option("header", True).option("timestampNTZFormat", TIME_FORMAT) \
              .csv(sinks.dataset_path(out, "series"))

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path(out, "series"))
    return start(writer, trigger)


def read_split(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.schema(SPLIT_SCHEMA).option("header", True).option("timestampNTZFormat", TIME_FORMAT) \
              .csv(sinks.dataset_path(out, "series"))
    return df.select(*dump.PARSED_COLUMNS)
