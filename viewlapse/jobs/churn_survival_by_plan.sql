-- Kaplan-Meier survival of viewers by subscription plan; those active in the last 30 days haven't churned yet.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  profile AS (SELECT * FROM subscribers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
  lives AS (SELECT user_id, floor((epoch_us(max(watch_date)) - epoch_us(min(watch_date))) / 86400000000)::INTEGER AS tenure_days,
                   max(watch_date) <= (SELECT max(watch_date) FROM clean) - INTERVAL 30 DAY AS ended FROM clean GROUP BY user_id),
  placed AS (SELECT subscription_plan, tenure_days, ended FROM lives LEFT JOIN profile USING (user_id)),
  steps AS (SELECT subscription_plan, tenure_days, count(*) AS churned FROM placed WHERE ended GROUP BY ALL),
  risk AS (SELECT s.subscription_plan, s.tenure_days, count(*) AS at_risk, any_value(churned) AS churned
           FROM steps s JOIN placed p ON s.subscription_plan IS NOT DISTINCT FROM p.subscription_plan AND p.tenure_days >= s.tenure_days GROUP BY ALL)
SELECT subscription_plan, tenure_days, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY subscription_plan ORDER BY tenure_days) AS survival
FROM risk
