-- Largest gap between the distributions of a feature at a cutoff and 14 days before it.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  span AS (SELECT min(watch_date) AS s, max(watch_date) AS t FROM clean),
  cuts AS (SELECT k, t - to_days(14 * k::INTEGER) AS cutoff, t - to_days(14 * k::INTEGER) - INTERVAL 44 DAY >= s AS reported
           FROM span, range(0, 1000) r(k) WHERE t - to_days(14 * k::INTEGER) - INTERVAL 30 DAY >= s),
  users AS (SELECT k, user_id, floor((epoch_us(any_value(cutoff)) - epoch_us(max(watch_date))) / 86400000000)::DOUBLE AS recency_days,
                   count(*)::DOUBLE AS sessions_30d, round(sum(watch_duration_minutes) FILTER (WHERE NOT isnan(watch_duration_minutes)), 6) AS watch_minutes_30d
            FROM clean, cuts WHERE watch_date > cutoff - INTERVAL 30 DAY AND watch_date <= cutoff GROUP BY k, user_id),
  long AS (SELECT k, 'recency_days' AS feature, recency_days AS v FROM users
           UNION ALL SELECT k, 'sessions_30d', sessions_30d FROM users
           UNION ALL SELECT k, 'watch_minutes_30d', watch_minutes_30d FROM users WHERE watch_minutes_30d IS NOT NULL),
  sides AS (SELECT k, feature, v, 1 AS a, 0 AS b FROM long UNION ALL SELECT k - 1, feature, v, 0, 1 FROM long),
  running AS (SELECT k, feature, sum(a) OVER (PARTITION BY k, feature ORDER BY v) AS ca, sum(b) OVER (PARTITION BY k, feature ORDER BY v) AS cb,
                     sum(a) OVER (PARTITION BY k, feature) AS na, sum(b) OVER (PARTITION BY k, feature) AS nb FROM sides),
  drifts AS (SELECT k, feature, max(na) AS users, max(nb) AS training_users, max(abs(ca / nullif(na, 0) - cb / nullif(nb, 0))) AS drift FROM running GROUP BY ALL)
SELECT cutoff, feature, coalesce(users, 0)::BIGINT AS users, coalesce(training_users, 0)::BIGINT AS training_users, drift
FROM cuts CROSS JOIN (VALUES ('recency_days'), ('sessions_30d'), ('watch_minutes_30d')) f(feature) LEFT JOIN drifts USING (k, feature)
WHERE reported
