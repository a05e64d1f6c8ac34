WITH booked AS (
  SELECT *, coalesce(subscription_plan = 'Free', false) AS is_trial
  FROM ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
), converts AS (
  SELECT date_trunc('month', min(timestamp) FILTER (NOT is_trial))::DATE AS month
  FROM booked
  GROUP BY customer_id
  HAVING min(timestamp) FILTER (is_trial) < min(timestamp) FILTER (NOT is_trial)
), paid AS (
  SELECT date_trunc('month', timestamp)::DATE AS month, sum(amount) AS mrr,
         count(DISTINCT customer_id) AS paying_customers
  FROM booked WHERE NOT is_trial GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM converts WHERE converts.month = paid.month) AS conversions
FROM paid
