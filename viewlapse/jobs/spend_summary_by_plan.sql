-- Records, missing spend and exact median spend per plan.
SELECT subscription_plan, count(*) AS records,
       count(*) FILTER (WHERE monthly_spend IS NULL OR isnan(monthly_spend)) AS missing_spend,
       median(monthly_spend) FILTER (WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend)) AS median_spend
FROM subscribers WHERE subscription_plan IS NOT NULL GROUP BY subscription_plan
