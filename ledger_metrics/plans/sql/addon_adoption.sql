WITH billed AS (
  SELECT customer_id, date_trunc('month', timestamp)::DATE AS month,
         arg_max(subscription_plan, list_position(
           ['Free', 'Basic', 'Pro', 'Enterprise', 'Custom'], subscription_plan)) AS subscription_plan
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  GROUP BY ALL
), addons AS (
  SELECT customer_id, date_trunc('month', timestamp)::DATE AS month, sum(amount) AS amount
  FROM ledger
  WHERE transaction_type = 'Add-on' AND category = 'Revenue' AND payment_status = 'Completed'
  GROUP BY ALL
)
SELECT month, subscription_plan, count(*) AS subscribers, count(amount) AS adopters,
       coalesce(sum(amount), 0) AS addon_revenue,
       round(10000 * adopters / subscribers) / 100 AS adoption_pct
FROM billed LEFT JOIN addons USING (customer_id, month)
WHERE subscription_plan IS NOT NULL
GROUP BY month, subscription_plan
