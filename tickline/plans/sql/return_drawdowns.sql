WITH clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1),
c AS (SELECT symbol, CAST(time AS DATE) AS date, time, close FROM clean WHERE close IS NOT NULL),
pk AS (SELECT *, max(close) OVER w AS peak FROM c
       WINDOW w AS (PARTITION BY symbol, date ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
peaked AS (SELECT *, max(CASE WHEN close = peak THEN time END) OVER w AS peak_time FROM pk
       WINDOW w AS (PARTITION BY symbol, date ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (SELECT *, 100 * ((close - peak) / nullif(peak, 0)) AS drawdown FROM peaked),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY drawdown NULLS LAST, time) AS rn FROM dd)
SELECT symbol, date, peak_time, time AS trough_time, drawdown FROM ranked WHERE rn = 1
