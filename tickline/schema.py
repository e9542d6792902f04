"""Fixed schemas of the input tables and of the standard bar table.

Nothing is inferred from the data: every reader names its schema.
"""

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
])

MANIFEST = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("entry", T.StringType()),
])

MINUTE_BARS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DUMP_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FETCH_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("typed_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

TABLES = {
    "listings": LISTINGS,
    "manifest": MANIFEST,
    "minute_bars": MINUTE_BARS,
    "dump_lines": DUMP_LINES,
    "fetch_responses": FETCH_RESPONSES,
    "lookup_requests": LOOKUP_REQUESTS,
}

# The standard bar table every source is turned into.
BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

BAR_COLUMNS = [f.name for f in BARS.fields]
PRICE_COLUMNS = ["open", "high", "low", "close"]

KINDS = {"string": T.StringType(), "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(), "double": T.DoubleType(),
         "bigint": T.LongType(), "int": T.IntegerType(), "boolean": T.BooleanType()}


def table(columns: str) -> T.StructType:
    """A schema written as 'name kind, name kind'; unlike Spark's own parser, it needs no session."""
    return T.StructType([T.StructField(name, KINDS[kind]) for name, kind in (c.split() for c in columns.split(","))])
