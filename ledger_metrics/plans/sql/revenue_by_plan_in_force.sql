WITH plans AS (
  SELECT customer_id, timestamp, max(subscription_plan) AS plan_in_force
  FROM ledger WHERE transaction_type = 'Subscription' AND subscription_plan IS NOT NULL
  GROUP BY ALL
), sales AS (
  FROM ledger WHERE category = 'Revenue' AND transaction_type IS DISTINCT FROM 'Subscription'
)
SELECT date_trunc('month', sales.timestamp)::DATE AS month, plan_in_force, transaction_type,
       count(*) AS transaction_count, count(DISTINCT sales.customer_id) AS customer_count,
       sum(amount) AS revenue
FROM sales ASOF LEFT JOIN plans
  ON sales.customer_id = plans.customer_id AND sales.timestamp >= plans.timestamp
GROUP BY ALL
