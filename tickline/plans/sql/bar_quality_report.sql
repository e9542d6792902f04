WITH b AS (SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, * FROM minute_bars),
d AS (SELECT symbol, file_name, time, open, high, low, close, volume, ingested_at, count(*) AS c FROM b GROUP BY ALL),
k AS (SELECT symbol, time, count(*) AS dk FROM d GROUP BY symbol, time),
per AS (SELECT symbol, count(*) AS rows,
  count(*) FILTER (WHERE time IS NULL) AS null_time,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price,
  count(*) FILTER (WHERE open = 0) AS zero_open,
  count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                     AND (high < low OR open < low OR open > high OR close < low OR close > high)) AS bad_range,
  count(*) FILTER (WHERE time IS NOT NULL AND ingested_at > time + INTERVAL 61 MINUTE) AS late_rows
  FROM b GROUP BY 1)
SELECT p.symbol, p.rows, p.rows - (SELECT count(*) FROM d WHERE d.symbol = p.symbol) AS repeated_rows,
  (SELECT count(*) FROM k WHERE k.symbol = p.symbol AND k.time IS NOT NULL AND k.dk >= 2) AS revised_keys,
  null_time, null_price, zero_open, bad_range, late_rows FROM per p
