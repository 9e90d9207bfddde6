-- Minutes watched per user in the last 7, 14 and 30 days before the 14-day cutoff.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.*, c.cutoff FROM clean, c
           WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  m AS (SELECT user_id, watch_date, cutoff,
               CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END AS minutes
        FROM feat)
SELECT user_id,
       sum(minutes) FILTER (WHERE watch_date > cutoff - INTERVAL 7 DAY) AS watch_minutes_7d,
       sum(minutes) FILTER (WHERE watch_date > cutoff - INTERVAL 14 DAY) AS watch_minutes_14d,
       sum(minutes) AS watch_minutes_30d
FROM m GROUP BY user_id
