WITH dictionary AS (
  SELECT coalesce(list(column_name || '=' || allowed_value), []) AS allowed FROM field_domains
)
SELECT transaction_id, timestamp, customer_id, amount,
       transaction_type || category || payment_status IS NOT NULL AS is_complete,
       list_has_all(allowed, [
         'transaction_type=' || transaction_type, 'subscription_plan=' || subscription_plan,
         'category=' || category, 'region=' || region, 'payment_status=' || payment_status,
         'customer_type=' || customer_type
       ]) AND timestamp <= TIMESTAMPTZ '2025-05-20 00:00:00+00' AS is_valid,
       count(*) OVER (PARTITION BY transaction_id) = 1 AS is_unique,
       transaction_type IS DISTINCT FROM 'Subscription'
         OR coalesce('subscription_plan=' || subscription_plan IN allowed, false) AS is_consistent,
       coalesce(created_at <= timestamp + INTERVAL 24 HOUR, true) AS is_timely,
       NOT coalesce(
         amount = 0
         OR amount < 0 AND category = 'Revenue'
           AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
         OR amount > 0 AND transaction_type IN ('Refund', 'Downgrade')
         OR amount > 0 AND category <> 'Revenue' AND 'category=' || category IN allowed,
         false) AS is_accurate,
       list_sum([is_complete, is_valid, is_unique, is_consistent, is_timely, is_accurate]::INT[])
         / 6 AS quality_score
FROM (SELECT *, (SELECT allowed FROM dictionary) AS allowed FROM ledger)
