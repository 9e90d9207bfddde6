-- Churn rate for each horizon over its own population.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  h AS (SELECT horizon_days::INTEGER AS horizon_days, max_t - to_days(horizon_days) AS cutoff, max_t
        FROM (VALUES (14), (30)) v(horizon_days), (SELECT max(watch_date) AS max_t FROM clean)),
  lab AS (
    SELECT h.horizon_days, s.user_id,
           count(*) FILTER (WHERE s.watch_date > h.cutoff AND s.watch_date <= h.max_t) AS sessions_in_horizon,
           max(s.watch_date) FILTER (WHERE s.watch_date <= h.cutoff) AS last_watch,
           bool_or(s.watch_date > h.cutoff - INTERVAL 30 DAY AND s.watch_date <= h.cutoff) AS in_pop,
           any_value(h.cutoff) AS cutoff
    FROM clean s, h GROUP BY h.horizon_days, s.user_id),
  pop AS (SELECT *, CASE WHEN sessions_in_horizon = 0 THEN 1 ELSE 0 END AS churn FROM lab WHERE in_pop)
SELECT horizon_days, count(*) AS users, avg(churn) AS churn_rate FROM pop GROUP BY horizon_days
