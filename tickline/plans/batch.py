"""Batch queries over a folder of landed tables.

Each function takes a session and the folder holding the parquet tables
(listings, manifest, minute_bars, dump_lines, fetch_responses,
lookup_requests) and returns a lazy DataFrame. Jobs that publish datasets
live in :mod:`tickline.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.columns import bar_return, strip_csv, ticker_key
from tickline.operators import (align, asof, clean, correlation, coverage, factors, graph, learning, lookup, quality,
                                reconcile, risk, rollups, series, sketches)
from tickline.plans.market import MarketData
from tickline.sources import dump, fetch
from tickline.sources import manifest as manifest_src
from tickline.sources.companies import sector_of

FIRST_TICKERS = 4  # the live entry point reads the first four manifest tickers
LOOKUP_TICKER = "qidx"  # a ticker as a user might type it
DUMP_SKIP = 500_000  # data lines the bulk-dump splitter drops before parsing
HEAD_ROWS = 20  # rows shown of each series
EXTREME_MOVES = 5
STRONG_PAIR_MIN_N = 30
STRONG_PAIR_CORRELATION = 0.35
TOP_PAIRS = 20
MAX_LAG_MINUTES = 5


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# Sources and scans


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest_src.read_manifest(MarketData(spark, root).manifest)


def first_symbols(spark: SparkSession, root: str) -> DataFrame:
    return manifest_src.first_entries(MarketData(spark, root).manifest, FIRST_TICKERS).select("position", "symbol")


def standard_bars(spark: SparkSession, root: str) -> DataFrame:
    return clean.standard_bars(MarketData(spark, root).minute_bars)


def series_order(spark: SparkSession, root: str) -> DataFrame:
    return series.series_order(clean.standard_bars(MarketData(spark, root).minute_bars))


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedupe_bars(MarketData(spark, root).minute_bars)


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each bar and when it was current, so that a backtest sees only what was known then."""
    return clean.bar_versions(MarketData(spark, root).minute_bars)


def parse_dump(spark: SparkSession, root: str) -> DataFrame:
    return dump.parse_dump(MarketData(spark, root).dump_lines)


def dump_after_skip(spark: SparkSession, root: str) -> DataFrame:
    return dump.parse_dump(MarketData(spark, root).dump_lines, skip=DUMP_SKIP)


def dump_symbols(spark: SparkSession, root: str) -> DataFrame:
    return dump.list_symbols(dump.parse_dump(MarketData(spark, root).dump_lines))


def fetch_response_bars(spark: SparkSession, root: str) -> DataFrame:
    return fetch.response_bars(MarketData(spark, root).fetch_responses)


# Series


def close_series(spark: SparkSession, root: str) -> DataFrame:
    return series.close_series(MarketData(spark, root).clean)


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    return MarketData(spark, root).returns


def first_four_returns(spark: SparkSession, root: str) -> DataFrame:
    """Closes and returns of the first four manifest tickers: the project's live entry point."""
    md = MarketData(spark, root)
    chosen = manifest_src.first_entries(md.manifest, FIRST_TICKERS).select(strip_csv("file_name")).collect()  # FIRST_TICKERS names
    bars = clean.clean_bars(md.rows_of(sorted({r[0] for r in chosen})))
    return bars.select("symbol", "time", "close", bar_return().alias("returns"))


def series_head(spark: SparkSession, root: str) -> DataFrame:
    return series.series_head(MarketData(spark, root).clean, HEAD_ROWS)


def close_to_close_returns(spark: SparkSession, root: str) -> DataFrame:
    return series.close_to_close_returns(MarketData(spark, root).clean)


def extreme_returns(spark: SparkSession, root: str) -> DataFrame:
    return rollups.extreme_returns(MarketData(spark, root).clean, EXTREME_MOVES)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_bars(MarketData(spark, root).clean)


def resample_bars_5min(spark: SparkSession, root: str) -> DataFrame:
    return rollups.resample_bars(MarketData(spark, root).clean, 5)


def vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.vwap_daily(MarketData(spark, root).clean)


def volume_profile_by_minute(spark: SparkSession, root: str) -> DataFrame:
    return rollups.volume_profile_by_minute(MarketData(spark, root).clean)


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rollups.return_histogram(MarketData(spark, root).returns)


# Quality and reconciliation


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_quality_report(MarketData(spark, root).minute_bars)


def manifest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return reconcile.manifest_reconcile(md.manifest, md.minute_bars, md.listings)


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return reconcile.compare_sources(md.clean, reconcile.latest_dump_rows(dump.parse_dump(md.dump_lines)))


# Lookup


def lookup_close(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return lookup.lookup_close(clean.clean_bars(md.rows_of([LOOKUP_TICKER.upper()])), md.manifest, LOOKUP_TICKER)


def lookup_returns(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return lookup.lookup_returns(clean.clean_bars(md.rows_of([LOOKUP_TICKER.upper()])), md.manifest, LOOKUP_TICKER)


def check_symbols(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return lookup.check_symbols(md.lookup_requests, md.manifest)


def lookup_popularity(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return lookup.lookup_popularity(md.lookup_requests, md.manifest)


def session_final_lookup(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return lookup.session_final_lookup(md.lookup_requests, md.manifest)


# Timeline, as-of joins and alignment


def reference_timeline(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    if md.reference is None:
        return _empty(spark, "time timestamp_ntz")
    return md.minute_bars.where((F.col("file_name") == md.reference_file) & F.col("time").isNotNull()) \
                         .select("time").distinct()


def timeline_gaps(spark: SparkSession, root: str) -> DataFrame:
    return coverage.timeline_gaps(reference_timeline(spark, root), 120)


def asof_reference_close(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    left = md.clean.select("symbol", "time", "close")
    right = md.reference_clean.select("time", "close")
    joined = asof.asof_join_forward(left, right, md.tolerance_seconds, right_cols={"close": "ref_close"},
                                    match_time="ref_time", left_key=["symbol", "time"])
    return joined.select("symbol", "time", "close", "ref_time", "ref_close")


def exact_reference_close(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    left = md.clean.select("symbol", "time", "close")
    right = md.reference_clean.select("time", "close")
    joined = asof.join_on_time(left, right, right_cols={"close": "ref_close"})
    return joined.select("symbol", "time", "close", "matched", "ref_close")


def align_returns(spark: SparkSession, root: str) -> DataFrame:
    return MarketData(spark, root).aligned


def align_returns_wide(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return align.align_wide(md.timeline, md.aligned, md.symbols)


def align_returns_filled(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return align.align_filled(md.timeline, md.aligned, md.symbols)


def filled_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's bars on the reference timeline, gaps filled with the last close at zero volume."""
    md = MarketData(spark, root)
    return align.fill_bars(md.timeline, md.clean)


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return coverage.symbol_coverage(md.clean, md.aligned, md.timeline)


# Correlations


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return correlation.correlation_matrix(md.aligned, tickers=md.ticker_count)


def correlate_with(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return correlation.correlate_with(md.aligned, md.reference_symbol, own=md.reference_aligned)


def beta_to_reference(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return correlation.beta_to(md.aligned, md.reference_symbol, own=md.reference_aligned)


def lead_lag_to_reference(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    return correlation.lead_lag(md.returns, md.reference_symbol, MAX_LAG_MINUTES, own=md.reference_returns)


def top_correlated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The strongest positive pairs: a top-k over the unordered correlation rows."""
    md = MarketData(spark, root)
    pairs = correlation.correlation_matrix(md.aligned, ordered=False, tickers=md.ticker_count)
    strong = pairs.where((F.col("n") >= STRONG_PAIR_MIN_N) & F.col("correlation").isNotNull())
    top = strong.orderBy(F.col("correlation").desc(), "symbol", "other").limit(TOP_PAIRS)
    w = Window.orderBy(F.col("correlation").desc(), "symbol", "other")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "other", "n", "correlation")


def sector_correlation(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    pairs = correlation.correlation_matrix(md.aligned, ordered=False, tickers=md.ticker_count).where(F.col("correlation").isNotNull())
    sectors = sector_of(md.listings)
    a = sectors.select(F.col("symbol").alias("symbol"), F.col("sector").alias("_sa"))
    b = sectors.select(F.col("symbol").alias("other"), F.col("sector").alias("_sb"))
    j = pairs.join(a, "symbol").join(b, "other")
    j = j.select(F.least("_sa", "_sb").alias("sector_a"), F.greatest("_sa", "_sb").alias("sector_b"), "correlation")
    return j.groupBy("sector_a", "sector_b").agg(F.count(F.lit(1)).alias("pairs"),
                                                 F.avg("correlation").alias("mean_correlation"))


# Graphs, sketches and learning

CLUSTER_MIN_N = 30
CLUSTER_MIN_CORRELATION = 0.35
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
QUANTILE_ACCURACY = 1000  # rank error at most 1/1000 of a ticker's returns
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-ticker sketch
LOOKUP_SUPPORT = 0.01
LOOKUP_ERROR = 0.001
SKETCH_DIMS = 256
FACTOR_COMPONENTS = 3
SECTOR_NEIGHBOURS = 5
REGIMES = 3


def correlation_clusters(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    pairs = correlation.correlation_matrix(md.aligned, ordered=False, tickers=md.ticker_count)
    symbols = md.clean.select("symbol").distinct()
    return graph.correlation_clusters(symbols, pairs, CLUSTER_MIN_N, CLUSTER_MIN_CORRELATION)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    r = MarketData(spark, root).returns.where(F.col("returns").isNotNull())
    agg = r.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("returns", QUANTILES, QUANTILE_ACCURACY).alias("_q"))
    names = ["q01", "q25", "q50", "q75", "q99"]
    return agg.select("symbol", "n", *[F.get("_q", i).alias(n) for i, n in enumerate(names)])


def approx_daily_active_symbols(spark: SparkSession, root: str) -> DataFrame:
    rows = MarketData(spark, root).minute_bars.where(F.col("time").isNotNull())
    return rows.groupBy(F.to_date("time").alias("date")).agg(
        F.approx_count_distinct(strip_csv("file_name"), DISTINCT_RSD).alias("symbols"),
        F.count(F.lit(1)).alias("rows"))


def approx_lookup_top_tickers(spark: SparkSession, root: str) -> DataFrame:
    req = MarketData(spark, root).lookup_requests
    typed = req.where(F.col("text").isNotNull() & (F.col("text") != "")).select(ticker_key("text").alias("symbol"))
    hh = sketches.heavy_hitters(typed, "symbol", LOOKUP_SUPPORT, LOOKUP_ERROR)
    return hh.select(F.col("key").alias("symbol"), F.col("estimate").alias("requests_estimate"))


def approx_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Estimated correlation of every pair's filled aligned returns, from per-ticker sketches."""
    md = MarketData(spark, root)
    values = md.aligned.select("time", "symbol", F.col("returns").alias("value"))
    sketched = sketches.projection_sketches(values, md.timeline, SKETCH_DIMS)
    return sketches.sketch_correlations(sketched)


def return_factors(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    values = md.aligned.select("time", "symbol", F.col("returns").alias("value"))
    return factors.principal_components(spark, values, md.timeline, md.symbols, FACTOR_COMPONENTS)


def predict_sector_from_returns(spark: SparkSession, root: str) -> DataFrame:
    md = MarketData(spark, root)
    pairs = correlation.correlation_matrix(md.aligned, tickers=md.ticker_count)
    return learning.predict_sectors(pairs, sector_of(md.listings), md.clean.select("symbol").distinct(), SECTOR_NEIGHBOURS,
                           STRONG_PAIR_MIN_N)


def return_regime_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.regime_clusters(learning.daily_features(MarketData(spark, root).clean), REGIMES)


VOLATILITY_MINUTES = 30


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-minute volatility of each ticker's bar returns, at every clean bar."""
    return risk.rolling_volatility(MarketData(spark, root).clean, VOLATILITY_MINUTES)


def return_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """Largest intraday fall of each ticker's close from its running peak, per day."""
    return risk.daily_drawdowns(MarketData(spark, root).clean)


def pair_spread_zscore(spark: SparkSession, root: str) -> DataFrame:
    """The spread of strongly correlated pairs at every shared time, against its trailing half hour."""
    md = MarketData(spark, root)
    pairs = correlation.correlation_matrix(md.aligned, ordered=False, tickers=md.ticker_count)
    return risk.pair_spreads(md.aligned, pairs.where((F.col("n") >= STRONG_PAIR_MIN_N) & (F.col("correlation") >= STRONG_PAIR_CORRELATION)))


def suggest_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The five most requested known tickers for each text typed so far."""
    md = MarketData(spark, root)
    return lookup.suggest_tickers(md.lookup_requests, md.manifest)


def unmet_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Tickers looked up in vain, with where their data could come from."""
    md = MarketData(spark, root)
    return lookup.unmet_lookups(md.lookup_requests, md.manifest, {
        "in_manifest": manifest_src.manifest_entries(md.manifest), "listed": md.listings,
        "in_dump": dump.parse_dump(md.dump_lines), "quoted": fetch.response_bars(md.fetch_responses).where(F.col("time").isNotNull())})


def correlation_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose correlation on the latest trading day departs from their correlation before it."""
    md = MarketData(spark, root)
    return correlation.correlation_changes(md.aligned, min_n=STRONG_PAIR_MIN_N, tickers=md.ticker_count)
