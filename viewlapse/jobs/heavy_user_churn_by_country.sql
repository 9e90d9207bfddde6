-- Churn of the heaviest fifth of viewers by the country they mostly watch from.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  cut AS (SELECT max(watch_date) - INTERVAL 14 DAY AS c FROM clean),
  win AS (SELECT clean.*, c FROM clean, cut WHERE watch_date > c - INTERVAL 30 DAY AND watch_date <= c),
  kept AS (SELECT DISTINCT user_id FROM clean, cut WHERE watch_date > c),
  pop AS (SELECT DISTINCT user_id, c, CASE WHEN user_id IN (SELECT user_id FROM kept) THEN 0 ELSE 1 END AS churn FROM win),
  mins AS (SELECT user_id, coalesce(sum(CASE WHEN NOT isnan(watch_duration_minutes) THEN watch_duration_minutes END), 0) AS minutes FROM win GROUP BY user_id),
  heavy AS (SELECT user_id FROM mins WHERE round(minutes, 6) >= (SELECT round(quantile_cont(minutes, 0.8), 6) FROM mins)),
  places AS (SELECT user_id, coalesce(n.country, location_country) AS country, count(*) AS k
             FROM win LEFT JOIN country_names n ON n.spelling = location_country GROUP BY ALL),
  home AS (SELECT user_id, country FROM places WHERE country IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY k DESC, country) = 1)
SELECT country, count(*) AS users, avg(churn) AS churn_rate
FROM pop JOIN heavy USING (user_id) LEFT JOIN home USING (user_id) GROUP BY country
