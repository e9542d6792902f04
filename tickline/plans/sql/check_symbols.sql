WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''),
t AS (SELECT upper(replace(text, 'ß', 'SS')) AS symbol, count(*) AS requests FROM lookup_requests WHERE text IS NOT NULL GROUP BY 1)
SELECT symbol, symbol || '.csv' IN (SELECT file_name FROM entries) AS known, requests FROM t
