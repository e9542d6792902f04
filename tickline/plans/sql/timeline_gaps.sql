WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''),
tl AS (SELECT DISTINCT time FROM minute_bars WHERE time IS NOT NULL AND file_name = (SELECT file_name FROM entries ORDER BY line_no LIMIT 1)),
nx AS (SELECT time AS gap_start, lead(time) OVER (ORDER BY time) AS gap_end FROM tl)
SELECT gap_start, gap_end, CAST(date_diff('second', gap_start, gap_end) AS BIGINT) AS seconds FROM nx
WHERE gap_end IS NOT NULL AND gap_end - gap_start > INTERVAL 120 SECOND
