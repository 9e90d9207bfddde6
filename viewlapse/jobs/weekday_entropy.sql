-- Shannon entropy (nats) of the weekdays of a user's feature-window sessions.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.*, c.cutoff FROM clean, c
           WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  d AS (SELECT user_id, dayofweek(watch_date) AS dow, count(*) AS n FROM feat GROUP BY user_id, dow),
  p AS (SELECT user_id, n / sum(n) OVER (PARTITION BY user_id) AS p FROM d)
SELECT user_id, -sum(p * ln(p)) + 0.0 AS dow_entropy_30d FROM p GROUP BY user_id
