-- Actual against predicted churn for score above 0.5, empty cells as 0.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  agg AS (
    SELECT s.user_id,
           max(s.watch_date) FILTER (WHERE s.watch_date <= c.cutoff) AS last_watch,
           count(*) FILTER (WHERE s.watch_date > c.cutoff - INTERVAL 30 DAY AND s.watch_date <= c.cutoff) AS sessions_30d,
           count(*) FILTER (WHERE s.watch_date > c.cutoff) AS after_cutoff,
           any_value(c.cutoff) AS cutoff
    FROM clean s, c GROUP BY s.user_id),
  users AS (
    SELECT user_id, sessions_30d, CASE WHEN after_cutoff = 0 THEN 1 ELSE 0 END AS churn,
           floor(epoch_us(cutoff - last_watch) / 86400000000.0)::INTEGER AS recency_days
    FROM agg WHERE sessions_30d > 0),
  scored AS (SELECT *, recency_days / 30.0 AS score, CASE WHEN recency_days / 30.0 > 0.5 THEN 1 ELSE 0 END AS predicted
             FROM users),
  grid AS (SELECT a::INTEGER AS actual, p::INTEGER AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT g.actual, g.predicted, count(s.user_id) AS users
FROM grid g LEFT JOIN scored s ON s.churn = g.actual AND s.predicted = g.predicted
GROUP BY g.actual, g.predicted
