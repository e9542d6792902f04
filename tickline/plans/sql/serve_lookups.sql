WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''), clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1),
summ AS (SELECT symbol, count(*) AS points, min(time) AS first_time, max(time) AS last_time, 
  count(*) FILTER (WHERE close IS NOT NULL AND open IS NOT NULL AND open <> 0) AS returns_points FROM clean GROUP BY 1),
lastc AS (SELECT symbol, close AS last_close FROM (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rn FROM clean) WHERE rn = 1),
r AS (SELECT request_id, upper(replace(text, 'ß', 'SS')) AS symbol FROM lookup_requests),
k AS (SELECT r.*, coalesce(r.symbol || '.csv' IN (SELECT file_name FROM entries), false) AS known FROM r)
SELECT k.request_id, k.symbol, k.known,
  CASE WHEN k.known THEN coalesce(s.points, 0) ELSE 0 END AS points,
  CASE WHEN k.known THEN s.first_time END AS first_time, CASE WHEN k.known THEN s.last_time END AS last_time,
  CASE WHEN k.known THEN lc.last_close END AS last_close,
  CASE WHEN k.known THEN coalesce(s.returns_points, 0) ELSE 0 END AS returns_points
FROM k LEFT JOIN summ s ON s.symbol = k.symbol LEFT JOIN lastc lc ON lc.symbol = k.symbol
