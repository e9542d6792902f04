WITH landed AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close, CAST(volume AS BIGINT) AS volume, ingested_at,
         row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time, ingested_at
                            ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                                     high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM minute_bars WHERE time IS NOT NULL),
compared AS (
  SELECT *, lag((open, high, low, close, volume)) OVER w IS NOT DISTINCT FROM (open, high, low, close, volume)
            AND row_number() OVER w > 1 AS repeats
  FROM landed WHERE rn = 1 WINDOW w AS (PARTITION BY symbol, time ORDER BY ingested_at))
SELECT symbol, time, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM compared WHERE NOT repeats WINDOW w AS (PARTITION BY symbol, time ORDER BY ingested_at)
