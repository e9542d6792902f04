WITH d AS (SELECT DISTINCT symbol, name, sector FROM listings)
SELECT symbol, name, sector, count(*) OVER (PARTITION BY symbol) > 1 AS conflict FROM d
