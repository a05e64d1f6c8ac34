WITH instants AS (
  SELECT customer_id, timestamp, max(subscription_plan) AS subscription_plan
  FROM ledger
  WHERE transaction_type = 'Subscription' AND subscription_plan IS NOT NULL
  GROUP BY ALL
), changes AS (
  SELECT *, subscription_plan IS DISTINCT FROM
              lag(subscription_plan) OVER (PARTITION BY customer_id ORDER BY timestamp) AS changed
  FROM instants
), numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer_id ORDER BY timestamp) AS version
  FROM changes
), runs AS (
  SELECT customer_id, version, subscription_plan, min(timestamp) AS valid_from,
         lead(min(timestamp)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
         max(timestamp) AS last_billed_at
  FROM numbered
  GROUP BY customer_id, version, subscription_plan
)
SELECT *, valid_to IS NULL AS is_current FROM runs
