WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''),
chosen AS (SELECT DISTINCT file_name FROM (SELECT file_name FROM entries ORDER BY line_no LIMIT 4)),
clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1)
SELECT symbol, time, close, 100 * ((close - open) / nullif(open, 0)) AS returns FROM clean
WHERE symbol || '.csv' IN (SELECT file_name FROM chosen)
