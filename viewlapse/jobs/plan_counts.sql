-- Profile records per subscription plan.
SELECT subscription_plan, count(*) AS records FROM subscribers
WHERE subscription_plan IS NOT NULL GROUP BY subscription_plan
