WITH file AS (WITH clean AS (
  SELECT symbol, time, open, high, low, close, volume, ingested_at FROM (
    SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, open, high, low, close,
           CAST(volume AS BIGINT) AS volume, ingested_at,
           row_number() OVER (PARTITION BY regexp_replace(file_name, '\.csv$', ''), time
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM minute_bars WHERE time IS NOT NULL) WHERE rn = 1),
copies AS (SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, time, count(*) AS copies FROM minute_bars WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT c.symbol, c.time, open, high, low, close, volume, ingested_at, copies FROM clean c JOIN copies k ON k.symbol = c.symbol AND k.time = c.time),
quote AS (WITH lines AS (
  SELECT request_id, symbol, requested_at, unnest(string_split(body, chr(10))) AS text,
         generate_subscripts(string_split(body, chr(10)), 1) - 1 AS line
  FROM fetch_responses WHERE status = 200 AND body IS NOT NULL AND split_part(body, chr(10), 1) = 'timestamp,open,high,low,close,volume'),
rb AS (
  SELECT request_id, CAST(line AS INTEGER) AS line, symbol, requested_at,
         CASE WHEN regexp_full_match(string_split(text, ',')[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(string_split(text, ',')[1], '%Y-%m-%d %H:%M:%S') END AS time,
         TRY_CAST(trim(string_split(text, ',')[2]) AS DOUBLE) AS open, TRY_CAST(trim(string_split(text, ',')[3]) AS DOUBLE) AS high,
         TRY_CAST(trim(string_split(text, ',')[4]) AS DOUBLE) AS low, TRY_CAST(trim(string_split(text, ',')[5]) AS DOUBLE) AS close,
         CAST(TRY_CAST(trim(string_split(text, ',')[6]) AS DOUBLE) AS BIGINT) AS volume
  FROM lines WHERE line >= 1 AND text <> ''),
best AS (SELECT *, row_number() OVER (PARTITION BY symbol, time ORDER BY requested_at DESC, request_id DESC) AS rn FROM rb WHERE time IS NOT NULL)
SELECT symbol, time, open, high, low, close, volume, request_id, requested_at >= time + INTERVAL 1 MINUTE AS final FROM best WHERE rn = 1),
dump AS (WITH hdr AS (SELECT min(line_no) AS h FROM dump_lines),
fields AS (SELECT line_no, string_split(line, ',') AS f FROM dump_lines WHERE line_no > (SELECT h FROM hdr)),
parsed AS (
  SELECT line_no, upper(trim(f[1])) AS symbol,
         CASE WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS time,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS open, TRY_CAST(trim(f[4]) AS DOUBLE) AS high,
         TRY_CAST(trim(f[5]) AS DOUBLE) AS low, TRY_CAST(trim(f[6]) AS DOUBLE) AS close,
         TRY_CAST(TRY_CAST(trim(f[7]) AS DOUBLE) AS BIGINT) AS volume
  FROM fields WHERE len(f) >= 8 AND trim(f[1]) <> '')
SELECT * FROM parsed),
found AS (
  SELECT symbol, time, open, high, low, close, volume, 'file' AS source, 1 AS rank FROM file
  UNION ALL SELECT symbol, time, open, high, low, close, volume, 'quote', 2 FROM quote WHERE final
  UNION ALL SELECT symbol, time, open, high, low, close, volume, 'dump', 3 FROM dump WHERE time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY line_no DESC) = 1)
SELECT symbol, time, open, high, low, close, volume, source, CAST(count(*) OVER (PARTITION BY symbol, time) AS INTEGER) AS sources
FROM found QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY rank) = 1
