WITH entries AS (
  SELECT line_no, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS file_name
  FROM manifest WHERE regexp_replace(entry, '^\s+|\s+$', '', 'g') <> ''),
s AS (SELECT session_id, count(*) AS requests, min(typed_at) AS started_at, max(typed_at) AS ended_at FROM lookup_requests GROUP BY 1),
last AS (SELECT session_id, text FROM (SELECT session_id, text, row_number() OVER (PARTITION BY session_id ORDER BY typed_at DESC, request_id DESC) AS rn FROM lookup_requests) WHERE rn = 1)
SELECT s.session_id, s.requests, s.started_at, s.ended_at, upper(replace(l.text, 'ß', 'SS')) AS final_symbol,
  coalesce(upper(replace(l.text, 'ß', 'SS')) || '.csv' IN (SELECT file_name FROM entries), false) AS known
FROM s JOIN last l ON l.session_id = s.session_id
