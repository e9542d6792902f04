"""Forward as-of join and exact time join.

Spark has no as-of join, and a bare range join plans as a nested loop. The
forward as-of join here cuts time into buckets at least as wide as the
tolerance, so a match lies in the left row's bucket or the next one:

1. every right row is emitted into its own bucket and the one before;
2. left and right rows are unioned and partitioned by (keys, bucket);
3. scanning each partition by time descending, right rows first on ties,
   ``last(right, ignorenulls)`` is the nearest right row at or after each left
   row;
4. matches beyond the tolerance become NULL.

The work is spread by time bucket, never by key alone, so a hot key does not
end up in one task, and duplicate left rows are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import micros_since_1970, time_bucket


def _dedupe_right(right: DataFrame, by: list[str], time_col: str, value_cols: list[str]) -> DataFrame:
    """One right row per (keys, time): the greatest struct of its values, for determinism."""
    if not value_cols:
        return right.select(*by, time_col).distinct()
    agg = right.groupBy(*by, time_col).agg(F.max(F.struct(*value_cols)).alias("_v"))
    return agg.select(*by, time_col, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def asof_join_forward(left: DataFrame, right: DataFrame, tolerance_seconds: int = 120,
                      by: Sequence[str] = (), left_time: str = "time", right_time: str = "time",
                      right_cols: dict[str, str] | None = None, match_time: str = "match_time",
                      left_key: Sequence[str] | None = None) -> DataFrame:
    """Give each left row the right row with the least time in [t, t + tolerance].

    ``right_cols`` maps right value columns to their output names. The matched
    right time is returned as ``match_time``. Rows with NULL times or keys never
    match. Left rows are kept one for one.

    With ``left_key`` (columns unique over the left rows, including the time)
    the match is an outer equi-join on (keys, bucket) with one right row per bucket,
    which holds the bucket's right rows as an array. Left rows are moved once at most, and stay
    in place when the right side is small enough to broadcast; otherwise the
    union-and-scan described above runs.
    """
    if left_key:
        return _asof_by_join(left, right, tolerance_seconds, list(by), left_time, right_time,
                             dict(right_cols or {}), match_time)
    by = list(by)
    right_cols = dict(right_cols or {})
    width = max(int(tolerance_seconds), 1)
    tol_us = int(tolerance_seconds) * 1_000_000

    r = right.select(*by, F.col(right_time).alias("_rt"),
                     *[F.col(c).alias(f"_rv_{i}") for i, c in enumerate(right_cols)])
    for k in by:
        r = r.where(F.col(k).isNotNull())
    r = r.where(F.col("_rt").isNotNull())
    value_names = [f"_rv_{i}" for i in range(len(right_cols))]
    r = _dedupe_right(r, by, "_rt", value_names)
    r_rows = r.select(
        *by,
        F.explode(F.array(time_bucket("_rt", width), time_bucket("_rt", width) - 1)).alias("_b"),
        micros_since_1970("_rt").alias("_us"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(left.select(F.struct(*left.columns)).schema[0].dataType).alias("_left"),
        F.struct(F.col("_rt").alias("t"), *[F.col(v).alias(v) for v in value_names]).alias("_right"))

    l_rows = left.select(
        *[F.col(k) for k in by],
        time_bucket(left_time, width).alias("_b"),
        micros_since_1970(left_time).alias("_us"),
        F.lit(1).alias("_side"),
        F.struct(*left.columns).alias("_left"),
        F.lit(None).cast(r_rows.schema["_right"].dataType).alias("_right"))

    w = Window.partitionBy(*by, "_b").orderBy(F.col("_us").desc(), F.col("_side").asc()) \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = l_rows.unionByName(r_rows).withColumn("_m", F.last("_right", ignorenulls=True).over(w))
    matched = scanned.where(F.col("_side") == 1)
    ok = F.col("_m").isNotNull() & (micros_since_1970(F.col("_m.t")) - F.col("_us") <= F.lit(tol_us))
    out_cols = [F.col(f"_left.{c}").alias(c) for c in left.columns]
    out_cols.append(F.when(ok, F.col("_m.t")).alias(match_time))
    for i, (_, name) in enumerate(right_cols.items()):
        out_cols.append(F.when(ok, F.col(f"_m._rv_{i}")).alias(name))
    return matched.select(*out_cols)


def join_on_time(left: DataFrame, right: DataFrame, by: Sequence[str] = (), time_col: str = "time",
                 right_cols: dict[str, str] | None = None, matched: str = "matched") -> DataFrame:
    """Left equi-join on (keys, time) with one right row per key; ``matched`` says whether one exists."""
    by = list(by)
    right_cols = dict(right_cols or {})
    r = right.where(F.col(time_col).isNotNull())
    r = _dedupe_right(r, by, time_col, list(right_cols))
    r = r.select(*by, time_col, F.lit(True).alias("_hit"),
                 *[F.col(c).alias(n) for c, n in right_cols.items()])
    joined = left.join(r, [*by, time_col], "left")
    return joined.withColumn(matched, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def _asof_by_join(left: DataFrame, right: DataFrame, tolerance_seconds: int, by: list[str], left_time: str,
                  right_time: str, right_cols: dict[str, str], match_time: str) -> DataFrame:
    width = max(int(tolerance_seconds), 1)
    tol_us = int(tolerance_seconds) * 1_000_000
    keys = [f"_rk_{k}" for k in by]
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in by], F.col(right_time).alias("_rt"),
                     *[F.col(c).alias(f"_rv_{i}") for i, c in enumerate(right_cols)])
    r = r.where(F.col("_rt").isNotNull())
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    value_names = [f"_rv_{i}" for i in range(len(right_cols))]
    r = _dedupe_right(r, keys, "_rt", value_names)
    buckets = F.array(time_bucket("_rt", width), time_bucket("_rt", width) - 1)
    # Times are unique within the keys, so the least struct is the one with the least time.
    near = F.collect_list(F.struct(micros_since_1970("_rt").alias("us"), F.col("_rt").alias("t"), *value_names)).alias("_near")
    r = r.withColumn("_rb", F.explode(buckets)).groupBy(*keys, "_rb").agg(near)
    lft = left.select("*", micros_since_1970(left_time).alias("_lu"), time_bucket(left_time, width).alias("_b"))
    joined = lft.join(r, [lft["_b"] == r["_rb"], *[lft[k] == r[f"_rk_{k}"] for k in by]], "left")
    within = F.filter("_near", lambda m: (m.us >= F.col("_lu")) & (m.us - F.col("_lu") <= F.lit(tol_us)))
    matched = joined.select(*[lft[c] for c in left.columns], F.array_min(within).alias("_m"))
    return matched.select(*left.columns, F.col("_m.t").alias(match_time),
                          *[F.col(f"_m._rv_{i}").alias(name) for i, name in enumerate(right_cols.values())])
