"""tickline: market time-series analytics on Apache Spark.

Loads one-minute price bars from per-ticker series files, bulk text dumps or a
quote service, cleans them, computes per-bar returns, aligns every ticker on a
reference timeline with a forward as-of match, correlates tickers, and publishes
the results as datasets partitioned by symbol for lookup by ticker.

Every operator is a function from DataFrames to DataFrames on the public PySpark
API, so a whole job compiles into one Catalyst plan.
"""

__version__ = "0.1.0"
