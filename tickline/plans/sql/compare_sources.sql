WITH clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1), hdr AS (SELECT min(line_no) AS h FROM dump_lines),
fields AS (SELECT line_no, string_split(line, ',') AS f FROM dump_lines WHERE line_no > (SELECT h FROM hdr)),
parsed AS (
  SELECT line_no, upper(trim(f[1])) AS symbol,
         CASE WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS time,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS open, TRY_CAST(trim(f[4]) AS DOUBLE) AS high,
         TRY_CAST(trim(f[5]) AS DOUBLE) AS low, TRY_CAST(trim(f[6]) AS DOUBLE) AS close,
         TRY_CAST(TRY_CAST(trim(f[7]) AS DOUBLE) AS BIGINT) AS volume
  FROM fields WHERE len(f) >= 8 AND trim(f[1]) <> ''),
dd AS (SELECT symbol, time, close FROM (SELECT *, row_number() OVER (PARTITION BY symbol, time ORDER BY line_no DESC) AS rn FROM parsed WHERE time IS NOT NULL) WHERE rn = 1)
SELECT coalesce(c.symbol, d.symbol) AS symbol, coalesce(c.time, d.time) AS time, c.close AS file_close, d.close AS dump_close,
  coalesce(c.close = d.close, false) AS same
FROM (SELECT symbol, time, close FROM clean) c JOIN dd d ON c.symbol = d.symbol AND c.time = d.time
