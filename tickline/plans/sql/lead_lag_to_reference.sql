WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''), ref AS (SELECT regexp_replace(file_name, '\.csv$', '') AS symbol FROM entries ORDER BY line_no LIMIT 1), clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1), rets AS (SELECT symbol, time, 100 * ((close - open) / nullif(open, 0)) AS returns FROM clean),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(-5, 6))
SELECT s.symbol, l.lag, count(*) AS n,
  CASE WHEN count(*) >= 2 THEN nullif(corr(s.returns, r.returns), 'NaN'::DOUBLE) END AS correlation
FROM rets s CROSS JOIN lags l JOIN rets r ON r.symbol = (SELECT symbol FROM ref) AND r.time = s.time + l.lag * INTERVAL 1 MINUTE
WHERE s.symbol <> (SELECT symbol FROM ref) AND s.returns IS NOT NULL AND r.returns IS NOT NULL
GROUP BY 1, 2
