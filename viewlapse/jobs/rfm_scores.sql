-- Recency, frequency and spend of every viewer, each scored from 1 to 5.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  profile AS (SELECT * FROM subscribers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
  users AS (SELECT user_id, max(watch_date) AS last_watch, count(*) AS sessions FROM clean GROUP BY user_id),
  vals AS (SELECT u.user_id, ((epoch_us((SELECT max(watch_date) FROM clean)) - epoch_us(last_watch)) // 86400000000)::INTEGER AS recency_days,
                  sessions, CASE WHEN NOT isnan(monthly_spend) THEN monthly_spend END AS monthly_spend
           FROM users u LEFT JOIN profile USING (user_id))
SELECT user_id, recency_days, sessions, monthly_spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY sessions) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       CASE WHEN monthly_spend IS NOT NULL THEN
         (1 + 5 * (rank() OVER (ORDER BY monthly_spend NULLS LAST) - 1) // count(monthly_spend) OVER ())::INTEGER END AS monetary_score
FROM vals
