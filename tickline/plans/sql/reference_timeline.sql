WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> '')
SELECT DISTINCT time FROM minute_bars WHERE time IS NOT NULL AND file_name = (SELECT file_name FROM entries ORDER BY line_no LIMIT 1)
