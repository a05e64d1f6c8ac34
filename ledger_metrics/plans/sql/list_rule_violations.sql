WITH dictionary AS (
  SELECT coalesce(list(column_name || '=' || allowed_value), []) AS allowed FROM field_domains
), checks AS (
  SELECT transaction_id, timestamp, customer_id, amount, unnest([
    ('completeness', 'transaction_id', transaction_id IS NULL),
    ('completeness', 'timestamp', timestamp IS NULL),
    ('completeness', 'customer_id', customer_id IS NULL),
    ('completeness', 'amount', amount IS NULL),
    ('completeness', 'transaction_type', transaction_type IS NULL),
    ('completeness', 'category', category IS NULL),
    ('completeness', 'payment_status', payment_status IS NULL),
    ('domain', 'transaction_type', 'transaction_type=' || transaction_type NOT IN allowed),
    ('domain', 'subscription_plan', 'subscription_plan=' || subscription_plan NOT IN allowed),
    ('domain', 'category', 'category=' || category NOT IN allowed),
    ('domain', 'region', 'region=' || region NOT IN allowed),
    ('domain', 'payment_status', 'payment_status=' || payment_status NOT IN allowed),
    ('domain', 'customer_type', 'customer_type=' || customer_type NOT IN allowed),
    ('non_zero', 'amount', amount = 0),
    ('sign', 'amount',
     amount < 0 AND category = 'Revenue'
       AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
     OR amount > 0 AND transaction_type IN ('Refund', 'Downgrade')
     OR amount > 0 AND category <> 'Revenue' AND 'category=' || category IN allowed),
    ('plan_required', 'subscription_plan', transaction_type = 'Subscription'
       AND coalesce('subscription_plan=' || subscription_plan NOT IN allowed, true)),
    ('not_future', 'timestamp', timestamp > TIMESTAMPTZ '2025-05-20 00:00:00+00'),
    ('timeliness', 'created_at', created_at > timestamp + INTERVAL 24 HOUR)
  ]::STRUCT(rule VARCHAR, column_name VARCHAR, broken BOOLEAN)[], recursive := true)
  FROM (SELECT *, (SELECT allowed FROM dictionary) AS allowed FROM ledger)
)
SELECT * EXCLUDE (broken) FROM checks WHERE broken
UNION ALL
SELECT transaction_id, timestamp, customer_id, amount, 'unique', 'transaction_id'
FROM ledger
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY updated_at DESC NULLS LAST, timestamp DESC, customer_id DESC, amount DESC) > 1
