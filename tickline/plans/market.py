"""The shared starting points of every job over a folder of landed tables.

``MarketData`` builds each derived frame once per job (clean bars, returns,
the reference ticker, its timeline, the aligned returns), so a job that needs
several of them composes one plan, and Spark reuses the identical exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.columns import strip_csv
from tickline.operators import align, clean, series
from tickline.sources import manifest as manifest_src
from tickline.sources.tables import read_table

TOLERANCE_SECONDS = 120  # forward as-of tolerance of the alignment


def ticker_rows(minute_bars: DataFrame, symbols: list[str]) -> DataFrame:
    """Raw rows of a few tickers; the literal file names reach the parquet reader, which skips other data."""
    names = [name for s in symbols for name in (s + ".csv", s)]
    return minute_bars.where(F.col("file_name").isin(names)).where(strip_csv("file_name").isin(symbols))


class MarketData:
    def __init__(self, spark: SparkSession, root: str, tolerance_seconds: int = TOLERANCE_SECONDS):
        self.spark = spark
        self.root = root
        self.tolerance_seconds = tolerance_seconds

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def minute_bars(self) -> DataFrame:
        return self.table("minute_bars")

    @cached_property
    def manifest(self) -> DataFrame:
        return self.table("manifest")

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def dump_lines(self) -> DataFrame:
        return self.table("dump_lines")

    @cached_property
    def fetch_responses(self) -> DataFrame:
        return self.table("fetch_responses")

    @cached_property
    def lookup_requests(self) -> DataFrame:
        return self.table("lookup_requests")

    @cached_property
    def clean(self) -> DataFrame:
        return clean.clean_bars(self.minute_bars)

    @cached_property
    def returns(self) -> DataFrame:
        return series.bar_returns(self.clean)

    @cached_property
    def reference(self) -> tuple[str, str] | None:
        """(file_name, symbol) of the first non-blank manifest entry."""
        return manifest_src.reference_entry(self.manifest)

    @property
    def reference_symbol(self) -> str | None:
        return self.reference[1] if self.reference else None

    @property
    def reference_file(self) -> str | None:
        return self.reference[0] if self.reference else None

    def rows_of(self, symbols: list[str]) -> DataFrame:
        return ticker_rows(self.minute_bars, symbols)

    def reference_rows(self) -> DataFrame:
        """Raw rows of the reference ticker."""
        return self.rows_of([self.reference_symbol] if self.reference else [])

    @cached_property
    def reference_clean(self) -> DataFrame:
        """Clean bars of the reference ticker alone."""
        return clean.clean_bars(self.reference_rows())

    @cached_property
    def timeline(self) -> DataFrame:
        """Distinct bar times of the reference ticker (its clean-bar times)."""
        if self.reference is None:
            return self.spark.createDataFrame([], "time timestamp_ntz")
        return self.reference_rows().where(F.col("time").isNotNull()).select("time").distinct()

    @cached_property
    def aligned(self) -> DataFrame:
        return align.align_returns(self.timeline, self.returns, self.tolerance_seconds)

    @cached_property
    def reference_returns(self) -> DataFrame:
        return series.bar_returns(self.reference_clean)

    @cached_property
    def reference_aligned(self) -> DataFrame:
        return align.align_returns(self.timeline, self.reference_returns, self.tolerance_seconds)

    @cached_property
    def ticker_count(self) -> int:
        """About how many tickers have rows, from the file names alone."""
        return self.minute_bars.select(F.approx_count_distinct("file_name")).first()[0]

    @cached_property
    def symbols(self) -> list[str]:
        """Distinct tickers with clean bars, sorted: a manifest-sized list for pivots and grids."""
        rows = self.minute_bars.where(F.col("time").isNotNull()) \
                   .select(strip_csv("file_name").alias("symbol")).distinct().collect()
        return sorted(r["symbol"] for r in rows)
