SELECT regexp_replace(file_name, '\.csv$', '') AS symbol,
       row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', '')
                          ORDER BY time, ingested_at, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
                                   low NULLS FIRST, volume NULLS FIRST) AS seq,
       time, open, high, low, close, CAST(volume AS BIGINT) AS volume, ingested_at
FROM minute_bars WHERE time IS NOT NULL
