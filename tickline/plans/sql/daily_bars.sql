WITH clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1)
SELECT symbol, CAST(time AS DATE) AS date, arg_min_null(open, time) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, time) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars FROM clean GROUP BY 1, 2
