"""Price history collected from an unreliable quote service, with a lasting record of every request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline import schema
from tickline.sources import fetch, sinks

REQUESTS = schema.table("symbol string, attempt int, run int, request_id bigint, requested_at timestamp_ntz, status int, body string")


def read_requests(spark: SparkSession, out: str) -> DataFrame:
    """Every request ever made, with its answer; after an error it has no request_id and no status."""
    path = sinks.dataset_path(out, "quote_requests")
    return spark.read.schema(REQUESTS).parquet(path) if sinks.exists(spark, path) else spark.createDataFrame([], REQUESTS)


def collect_quotes(spark: SparkSession, listings: DataFrame, request: Callable[[DataFrame], DataFrame], out: str, attempts: int = 3) -> DataFrame:
    """Request every listed symbol that still lacks a usable answer, up to ``attempts`` times; returns all requests so far.

    ``request`` takes a DataFrame of (symbol, attempt) and returns the service's answers in the columns
    of ``fetch_intraday``, which also bounds how many requests run at once: ``lambda asked:
    fetch.fetch_intraday(asked, fetcher)``. A symbol without an answer counts as an error. Each round of
    requests is recorded as a whole with its answers before anything else is done, so that what has
    arrived isn't asked for again. Bars of usable answers go to dataset ``fetched_bars``.
    """
    listed = listings.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    run = (read_requests(spark, out).agg(F.max("run")).first()[0] or 0) + 1
    for _ in range(attempts):
        made = read_requests(spark, out)
        past = made.groupBy("symbol").agg(F.max("attempt").alias("attempt"), F.bool_or(fetch.is_usable()).alias("arrived"))
        asked = listed.join(past, "symbol", "left").where(~F.coalesce("arrived", F.lit(False))) \
                      .select("symbol", (F.coalesce("attempt", F.lit(0)) + 1).cast("int").alias("attempt")).checkpoint()
        if asked.isEmpty():
            break
        answers = request(asked).select("symbol", "request_id", "requested_at", "status", "body")
        answers = answers.withColumn("request_id", F.when(F.col("status").isNotNull(), F.col("request_id")))
        asked.join(answers, "symbol", "left").withColumn("run", F.lit(run)).select(REQUESTS.fieldNames()) \
             .write.mode("append").parquet(sinks.dataset_path(out, "quote_requests"))

    arrived, path = fetch.usable(read_requests(spark, out)), sinks.dataset_path(out, "fetched_bars")
    if sinks.exists(spark, path):  # also completes a run that was stopped before it stored its bars
        arrived = arrived.join(spark.read.schema(schema.BARS).parquet(path).select("symbol").distinct(), "symbol", "left_anti")
    sinks.publish_table(fetch.intraday_bars(arrived).select(*schema.BAR_COLUMNS).checkpoint(), out, "fetched_bars")
    return read_requests(spark, out)
