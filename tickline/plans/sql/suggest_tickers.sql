WITH typed AS (
  SELECT upper(replace(text, 'ß', 'SS')) AS prefix, count(*) AS requests FROM lookup_requests WHERE text <> '' GROUP BY 1), entries AS (
  SELECT DISTINCT regexp_replace(entry, '^\s+|\s+$', '', 'g') AS entry FROM manifest), known AS (
  SELECT left(entry, length(entry) - 4) AS symbol FROM entries WHERE suffix(entry, '.csv')), ranked AS (
  SELECT t.prefix, k.symbol, coalesce(r.requests, 0) AS requests,
    row_number() OVER (PARTITION BY t.prefix ORDER BY coalesce(r.requests, 0) DESC, k.symbol) AS rank
  FROM typed t JOIN known k ON starts_with(k.symbol, t.prefix) LEFT JOIN typed r ON r.prefix = k.symbol)
SELECT prefix, rank, symbol, requests FROM ranked WHERE rank <= 5
