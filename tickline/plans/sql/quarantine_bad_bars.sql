SELECT file_name, time, open, high, low, close, volume, ingested_at,
  CASE WHEN time IS NULL THEN 'null_time'
       WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
       WHEN open = 0 THEN 'zero_open'
       WHEN high < low OR open < low OR open > high OR close < low OR close > high THEN 'bad_range' END AS reason
FROM minute_bars
WHERE time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR open = 0
   OR high < low OR open < low OR open > high OR close < low OR close > high
