"""Answers each typed lookup with the ticker's latest price that had landed at that moment.

Keystrokes and bars arrive as two streams, either of which may run ahead. What bars
have landed is kept in two small forms: per ticker, landing time and delivery the best bar
(``quote_steps``), and the best one of every hour (``quote_hours``). A lookup waits until bars
from after its typing have landed, so that later rows can't change its answer. Every
micro-batch writes only partitions with its own number, so a replay repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline import schema
from tickline.functions.columns import strip_csv, ticker_key, time_bucket
from tickline.operators.lookup import known_flag
from tickline.sources import sinks
from tickline.streaming.common import checkpoint_path, landing_stream, start

HOUR = 3600
BEST = "time timestamp_ntz, ingested_at timestamp_ntz, close double"  # in this order: the greatest is the answer
STEPS = schema.table(f"symbol string, at timestamp_ntz, hour bigint, {BEST}, batch bigint, date date")
HOURS = schema.table(f"symbol string, hour bigint, {BEST}, landed_until timestamp_ntz, batch bigint")
WAITING = schema.table("request_id bigint, symbol string, known boolean, at timestamp_ntz, batch bigint")
ANSWERS = schema.table("request_id bigint, symbol string, known boolean, bar_time timestamp_ntz, close double, part string")


def _best() -> Column:
    return F.struct("time", "ingested_at", "close")


def _read(spark: SparkSession, out: str, name: str, columns) -> DataFrame:
    path = sinks.dataset_path(out, name)
    return spark.read.schema(columns).parquet(path) if sinks.exists(spark, path) else spark.createDataFrame([], columns)


def _write(df: DataFrame, out: str, name: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(sinks.dataset_path(out, name))


def lookup_quotes(spark: SparkSession, requests_landing: str, bars_landing: str, manifest: DataFrame, out: str, trigger: dict | None = None,
                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the answers of landed lookups to dataset ``lookup_quotes``, each once.

    Unknown tickers are answered at once, the others when a later bar has landed;
    ``answer_waiting`` settles the rest when no more bars are to come.
    """
    requests = landing_stream(spark, requests_landing, "lookup_requests", files_per_trigger).select(
        "request_id", ticker_key("text").alias("symbol"), F.col("typed_at").alias("at"), F.lit(None).cast("timestamp_ntz").alias("time"),
        F.lit(None).cast("double").alias("close"))
    bars = landing_stream(spark, bars_landing, "minute_bars", files_per_trigger).where(F.col("file_name").endswith(".csv")).select(
        F.lit(None).cast("bigint").alias("request_id"), strip_csv("file_name").alias("symbol"), F.col("ingested_at").alias("at"), "time", "close")

    def answer(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        steps = batch.where(F.col("request_id").isNull()).withColumn("ingested_at", F.col("at")) \
                     .groupBy("symbol", "at").agg(F.max(F.when(F.col("time").isNotNull(), _best())).alias("b"))
        _write(steps.select("symbol", "at", time_bucket("at", HOUR).alias("hour"), "b.*", F.lit(number).cast("bigint").alias("batch"), F.to_date("at").alias("date")),
               out, "quote_steps", "date", "batch")
        own = _read(spark, out, "quote_steps", STEPS).where(F.col("batch") == number)
        hours = own.groupBy("symbol", "hour").agg(F.max(F.when(F.col("time").isNotNull(), _best())).alias("b"), F.max("at").alias("landed_until"))
        _write(hours.select("symbol", "hour", "b.*", "landed_until", F.lit(number).cast("bigint").alias("batch")), out, "quote_hours", "batch")

        typed = known_flag(batch.where(F.col("request_id").isNotNull()).select("request_id", "symbol", "at"), manifest)
        waiting = _waiting(spark, out, number - 1).unionByName(typed.select("request_id", "symbol", "known", "at"))
        # Rows that landed at the very last moment seen may still have companions to come.
        horizon = _read(spark, out, "quote_hours", HOURS).where(F.col("batch") <= number).agg(F.max("landed_until")).first()[0]
        due = ~F.col("known") | F.coalesce(F.col("at") < F.lit(horizon).cast("timestamp_ntz"), F.lit(False))
        _write(waiting.where(~due).withColumn("batch", F.lit(number).cast("bigint")), out, "lookups_waiting", "batch")
        _write(quotes_at(spark, out, waiting.where(due), number).withColumn("part", F.lit(str(number))), out, "lookup_quotes", "part")
        batch.unpersist()

    return start(requests.unionByName(bars).writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_path(out, "lookup_quotes")), trigger)


def _waiting(spark: SparkSession, out: str, number: int) -> DataFrame:
    """Lookups that were still unanswered after a micro-batch, and weren't settled since."""
    settled = _read(spark, out, "lookup_quotes", ANSWERS).where(F.col("part") == f"rest-{number}").select("request_id")
    return _read(spark, out, "lookups_waiting", WAITING).where(F.col("batch") == number).drop("batch").join(settled, "request_id", "left_anti")


def quotes_at(spark: SparkSession, out: str, requests: DataFrame, number: int) -> DataFrame:
    """(request_id, symbol, known, bar_time, close) from the bars that had landed at each request's time.

    Within the hour of typing, bars and requests are put in order of time; the best bar
    of all earlier hours comes from the hourly table. No task holds more than an hour of a ticker.
    """
    asked = requests.withColumn("hour", time_bucket("at", HOUR))
    known = asked.where("known")
    dates = [r[0] for r in known.select(F.to_date("at")).distinct().collect()]  # calendar dates, which prune the scan
    steps = _read(spark, out, "quote_steps", STEPS).where(F.col("date").isin(dates) if dates else F.lit(False)).where(F.col("batch") <= number)
    steps = steps.select("symbol", "hour", "at", F.when(F.col("time").isNotNull(), _best()).alias("b"))
    events = steps.unionByName(known.select("symbol", "hour", "at", "request_id"), allowMissingColumns=True)
    so_far = Window.partitionBy("symbol", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_hour = events.withColumn("b", F.max("b").over(so_far)).where("request_id IS NOT NULL").select("request_id", "symbol", "hour", "b")

    hours = _read(spark, out, "quote_hours", HOURS).where((F.col("batch") <= number) & F.col("time").isNotNull()).select("symbol", "hour", _best().alias("b"))
    wanted = known.select("symbol", "hour").distinct().withColumn("wanted", F.lit(True))
    hours = hours.unionByName(wanted, allowMissingColumns=True).groupBy("symbol", "hour").agg(F.max("b").alias("b"), F.max("wanted").alias("wanted"))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.withColumn("before", F.max("b").over(earlier)).where("wanted").select("symbol", "hour", "before")

    best = in_hour.join(before, ["symbol", "hour"]).select("request_id", F.greatest("b", "before").alias("b"))
    return asked.join(best, "request_id", "left").select("request_id", "symbol", "known", F.col("b.time").alias("bar_time"), F.col("b.close").alias("close"))


def answer_waiting(spark: SparkSession, out: str) -> None:
    """Answer the lookups still waiting, for when all bars of the time they were typed have landed."""
    number = _read(spark, out, "quote_hours", HOURS).agg(F.max("batch")).first()[0]
    last = _read(spark, out, "lookups_waiting", WAITING).agg(F.max("batch")).first()[0]
    if last is not None:
        rest = quotes_at(spark, out, _waiting(spark, out, last), max(last, number or 0)).withColumn("part", F.lit(f"rest-{last}"))
        rest.checkpoint().write.mode("append").partitionBy("part").parquet(sinks.dataset_path(out, "lookup_quotes"))


def read_quotes(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, out, "lookup_quotes", ANSWERS).drop("part")
