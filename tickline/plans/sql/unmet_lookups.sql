WITH entries AS (
  SELECT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name FROM manifest),
final AS (
  SELECT upper(replace(text, 'ß', 'SS')) AS text, typed_at FROM (
    SELECT text, typed_at, row_number() OVER (PARTITION BY session_id ORDER BY typed_at DESC, request_id DESC) AS rn FROM lookup_requests) WHERE rn = 1),
unmet AS (
  SELECT replace(regexp_replace(text, '^\s+|\s+$', '', 'g'), '.', '_') AS symbol, typed_at
  FROM final WHERE text IS NOT NULL AND text || '.csv' NOT IN (SELECT file_name FROM entries)),
dumped AS (
  SELECT upper(trim(string_split(line, ',')[1])) AS symbol FROM dump_lines
  WHERE line_no > (SELECT min(line_no) FROM dump_lines) AND len(string_split(line, ',')) >= 8 AND trim(string_split(line, ',')[1]) <> ''),
quotes AS (
  SELECT symbol, unnest(string_split(body, chr(10))[2:]) AS line FROM fetch_responses
  WHERE status = 200 AND split_part(body, chr(10), 1) = 'timestamp,open,high,low,close,volume'),
quoted AS (
  SELECT symbol FROM quotes WHERE regexp_full_match(split_part(line, ',', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(split_part(line, ',', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT symbol, count(*) AS sessions, max(typed_at) AS last_typed,
  symbol IN (SELECT replace(regexp_replace(file_name, '\.csv$', ''), '.', '_') FROM entries) AS in_manifest,
  symbol IN (SELECT replace(symbol, '.', '_') FROM listings WHERE symbol IS NOT NULL) AS listed,
  symbol IN (SELECT replace(symbol, '.', '_') FROM dumped) AS in_dump,
  symbol IN (SELECT replace(symbol, '.', '_') FROM quoted WHERE symbol IS NOT NULL) AS quoted
FROM unmet WHERE symbol <> '' GROUP BY symbol
