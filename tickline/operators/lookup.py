"""The ticker lookup: typed texts, known and unknown tickers, and the series a chart shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import bar_return, ticker_key, trim_space
from tickline.sources.manifest import listed_files


def known_flag(df: DataFrame, manifest: DataFrame, symbol: str = "symbol", name: str = "known") -> DataFrame:
    """Add whether ``symbol + '.csv'`` is a (trimmed) manifest entry; NULL and '' are unknown.

    The manifest side is the distinct list of file names, which adaptive
    execution broadcasts when it is small.
    """
    files = listed_files(manifest).select(F.col("file_name").alias("_file"), F.lit(True).alias("_known"))
    keyed = df.withColumn("_file", F.concat(F.col(symbol), F.lit(".csv")))
    joined = keyed.join(files, "_file", "left")
    return joined.withColumn(name, F.coalesce(F.col("_known") & (F.col(symbol) != ""), F.lit(False))).drop("_file", "_known")


def symbol_series(bars: DataFrame, manifest: DataFrame, ticker: str) -> DataFrame:
    """Clean bars of one typed ticker (upper-cased, not trimmed), empty when it is unknown."""
    symbol = ticker.upper()
    wanted = listed_files(manifest).where(F.col("file_name") == symbol + ".csv").select(F.lit(symbol).alias("symbol"))
    return bars.where(F.col("symbol") == symbol).join(wanted, "symbol", "left_semi")


def lookup_close(bars: DataFrame, manifest: DataFrame, ticker: str) -> DataFrame:
    """(time, close) of a typed ticker in any case; nothing for an unknown one."""
    return symbol_series(bars, manifest, ticker).select("time", "close")


def lookup_returns(bars: DataFrame, manifest: DataFrame, ticker: str) -> DataFrame:
    """(time, returns) of a typed ticker in any case; nothing for an unknown one."""
    return symbol_series(bars, manifest, ticker).select("time", bar_return().alias("returns"))


def check_symbols(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per distinct typed ticker: known or not, and how often it was requested."""
    typed = requests.where(F.col("text").isNotNull()).select(ticker_key("text").alias("symbol"))
    counted = typed.groupBy("symbol").agg(F.count(F.lit(1)).alias("requests"))
    return known_flag(counted, manifest).select("symbol", "known", "requests")


def lookup_popularity(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Requests and distinct sessions per known ticker."""
    typed = requests.where(F.col("text").isNotNull()).select(ticker_key("text").alias("symbol"), "session_id")
    counted = typed.groupBy("symbol").agg(F.count(F.lit(1)).alias("requests"),
                                          F.countDistinct("session_id").alias("sessions"))
    return known_flag(counted, manifest).where(F.col("known")).select("symbol", "requests", "sessions")


def session_final_lookup(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """What each session ended on: its last text (by time, then request id) and whether it is known."""
    last = F.max_by("text", F.struct("typed_at", "request_id"))
    s = requests.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("typed_at").alias("started_at"),
        F.max("typed_at").alias("ended_at"), last.alias("_text"))
    s = s.withColumn("final_symbol", ticker_key("_text"))
    return known_flag(s, manifest, "final_symbol").select(
        "session_id", "requests", "started_at", "ended_at", "final_symbol", "known")


def series_summary(bars: DataFrame, returns: DataFrame) -> DataFrame:
    """Per ticker what a chart shows: points, first and last time, last close, return points."""
    b = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("points"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"), F.max_by("close", "time").alias("last_close"))
    r = returns.where(F.col("returns").isNotNull()).groupBy("symbol") \
               .agg(F.count(F.lit(1)).alias("returns_points"))
    return b.join(r, "symbol", "left")


def serve_lookups(requests: DataFrame, manifest: DataFrame, summary: DataFrame) -> DataFrame:
    """Answer every request: upper-cased symbol, known or not, and the chart summary."""
    typed = requests.select("request_id", ticker_key("text").alias("symbol"))
    flagged = known_flag(typed, manifest)
    joined = flagged.join(summary, "symbol", "left")
    k = F.col("known")
    return joined.select(
        "request_id", "symbol", "known",
        F.when(k, F.coalesce(F.col("points"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("points"),
        F.when(k, F.col("first_time")).alias("first_time"),
        F.when(k, F.col("last_time")).alias("last_time"),
        F.when(k, F.col("last_close")).alias("last_close"),
        F.when(k, F.coalesce(F.col("returns_points"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("returns_points"))


def suggest_tickers(requests: DataFrame, manifest: DataFrame, most: int = 5) -> DataFrame:
    """(prefix, rank, symbol, requests): for each text typed so far, the most requested known tickers that start with it.

    Every known ticker is listed under its own first letters and joined to the typed
    texts; each task keeps only the best ``most`` of a text before they are moved.
    """
    typed = requests.select(ticker_key("text").alias("prefix")).where("prefix != ''").groupBy("prefix").agg(F.count(F.lit(1)).alias("requests"))
    known = listed_files(manifest).where(F.col("file_name").endswith(".csv")).select(F.expr("left(file_name, char_length(file_name) - 4)").alias("symbol")).distinct()
    asked = known.join(typed.withColumnRenamed("prefix", "symbol"), "symbol", "left").select("symbol", F.coalesce("requests", F.lit(0)).alias("requests"))
    starts = F.transform(F.sequence(F.lit(1), F.char_length("symbol")), lambda n: F.col("symbol").substr(F.lit(1), n))
    found = asked.where("symbol != ''").select(F.explode(starts).alias("prefix"), "symbol", "requests").join(typed.select("prefix"), "prefix")
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("requests"), "symbol"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("prefix", "rank", "symbol", "requests")


def unmet_lookups(requests: DataFrame, manifest: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Tickers that sessions ended on in vain, and which sources have them: (symbol, sessions, last_typed, one flag per source).

    ``sources`` holds a table of symbols under the name of each flag. Share classes may be written
    with a dot or an underscore. A session's last text is found by an aggregate, so many requests of one
    session are combined where they are read.
    """
    def plain(symbol):
        return F.replace(symbol, F.lit("."), F.lit("_"))

    last = requests.groupBy("session_id").agg(F.max(F.struct("typed_at", "request_id", "text")).alias("last")) \
                   .select(ticker_key("last.text").alias("symbol"), "last.typed_at")
    unmet = known_flag(last, manifest).where(~F.col("known")).select(plain(trim_space("symbol")).alias("symbol"), "typed_at").where("symbol != ''")
    found = unmet.groupBy("symbol").agg(F.count(F.lit(1)).alias("sessions"), F.max("typed_at").alias("last_typed"))
    for name, symbols in sources.items():
        has = symbols.select(plain(F.col("symbol")).alias("symbol")).distinct().withColumn(name, F.lit(True))
        found = found.join(has, "symbol", "left").withColumn(name, F.coalesce(name, F.lit(False)))
    return found
