-- Share of each monthly cohort of new viewers who watch in each later month.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  seen AS (SELECT DISTINCT user_id, date_trunc('month', watch_date)::DATE AS m FROM clean),
  firsts AS (SELECT user_id, min(m) AS cohort_month FROM seen GROUP BY user_id),
  sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY cohort_month),
  grid AS (SELECT cohort_month, cohort_users, k::INTEGER AS months_since FROM sizes, range(0, 1000) r(k)
           WHERE cohort_month + to_months(k::INTEGER) <= (SELECT max(m) FROM seen)),
  act AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, count(*) AS n
          FROM seen JOIN firsts USING (user_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_since, cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM grid g LEFT JOIN act USING (cohort_month, months_since)
