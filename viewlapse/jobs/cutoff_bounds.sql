-- First and last clean session, cutoff, feature start and label end per horizon.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  b AS (SELECT min(watch_date) AS f, max(watch_date) AS t FROM clean),
  h AS (SELECT * FROM (VALUES (14), (30)) v(horizon_days))
SELECT horizon_days::INTEGER AS horizon_days, f AS first_date, t AS last_date,
       t - to_days(horizon_days) AS cutoff, t - to_days(horizon_days + 30) AS feature_start, t AS label_end
FROM h, b
