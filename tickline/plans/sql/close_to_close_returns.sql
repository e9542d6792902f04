WITH clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1),
p AS (SELECT symbol, time, close, lag(time) OVER w AS prev_time, lag(close) OVER w AS prev_close FROM clean
      WINDOW w AS (PARTITION BY symbol ORDER BY time))
SELECT symbol, time, prev_time, 100 * ((close - prev_close) / nullif(prev_close, 0)) AS returns FROM p
