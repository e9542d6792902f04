WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''), ref AS (SELECT regexp_replace(file_name, '\.csv$', '') AS symbol FROM entries ORDER BY line_no LIMIT 1), clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1),
refbars AS (SELECT time AS ref_time, close AS ref_close FROM clean WHERE symbol = (SELECT symbol FROM ref)),
m AS (SELECT c.symbol, c.time, min(r.ref_time) AS ref_time FROM clean c JOIN refbars r
      ON r.ref_time >= c.time AND r.ref_time <= c.time + INTERVAL 120 SECOND GROUP BY 1, 2)
SELECT c.symbol, c.time, c.close, m.ref_time, r.ref_close FROM clean c
LEFT JOIN m ON m.symbol = c.symbol AND m.time = c.time LEFT JOIN refbars r ON r.ref_time = m.ref_time
