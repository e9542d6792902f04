WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''),
u AS (SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, 1 AS m, 0 AS b, false AS l FROM entries
      UNION ALL SELECT regexp_replace(file_name, '\.csv$', ''), 0, 1, false FROM minute_bars
      UNION ALL SELECT replace(symbol, '.', '_'), 0, 0, true FROM listings)
SELECT symbol, CAST(sum(m) AS BIGINT) AS manifest_entries, CAST(sum(b) AS BIGINT) AS bar_rows, bool_or(l) AS listed FROM u GROUP BY 1
