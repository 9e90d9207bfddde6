-- Rows by whole days behind the latest session time received before them.
WITH r AS (
  SELECT watch_date, max(watch_date) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM watch_history),
  d AS (SELECT greatest(0, floor(epoch_us(m - watch_date) / 86400000000.0))::INTEGER AS days_late
        FROM r WHERE watch_date IS NOT NULL AND m IS NOT NULL)
SELECT days_late, count(*) AS rows FROM d GROUP BY days_late
