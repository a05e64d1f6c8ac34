WITH charges AS (
  SELECT *, list_position(['Free', 'Basic', 'Pro', 'Enterprise', 'Custom'], subscription_plan) AS tier
  FROM ledger WHERE transaction_type = 'Subscription'
), pairs AS (
  SELECT customer_id, lag(subscription_plan) OVER history AS from_plan,
         subscription_plan AS to_plan,
         if(tier > lag(tier) OVER history, 'upgrade', 'downgrade') AS direction
  FROM charges WHERE tier > 0
  WINDOW history AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id, tier)
)
SELECT from_plan, to_plan, direction, count(*) AS transitions,
       count(DISTINCT customer_id) AS customer_count
FROM pairs
WHERE from_plan <> to_plan
GROUP BY ALL
