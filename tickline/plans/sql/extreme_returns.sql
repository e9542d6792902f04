WITH clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1),
r AS (SELECT symbol, time, 100 * ((close - open) / nullif(open, 0)) AS returns FROM clean),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY abs(returns) DESC, time) AS rank FROM r WHERE returns IS NOT NULL)
SELECT symbol, CAST(rank AS INTEGER) AS rank, time, returns FROM k WHERE rank <= 5
