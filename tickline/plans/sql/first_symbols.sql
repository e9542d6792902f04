WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> '')
SELECT row_number() OVER (ORDER BY line_no) AS position, regexp_replace(file_name, '\.csv$', '') AS symbol
FROM (SELECT * FROM entries ORDER BY line_no LIMIT 4)
