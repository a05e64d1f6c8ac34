WITH labels AS (
  SELECT column_name, value
  FROM ledger UNPIVOT (value FOR column_name IN (
    transaction_type, subscription_plan, category, region, payment_status, customer_type))
), required AS (
  SELECT column_name, missing
  FROM (SELECT COLUMNS(*) IS NULL FROM ledger) UNPIVOT (missing FOR column_name IN (
    transaction_id, "timestamp", customer_id, amount, transaction_type, category, payment_status))
), checks (rule, column_name, broken) AS (
  SELECT 'completeness', column_name, missing FROM required
  UNION ALL
  SELECT 'domain', labels.column_name, allowed_value IS NULL
  FROM labels LEFT JOIN field_domains AS d
    ON d.column_name = labels.column_name AND allowed_value = value
  UNION ALL
  SELECT 'unique', 'transaction_id', row_number() OVER (PARTITION BY transaction_id) > 1 FROM ledger
  UNION ALL
  SELECT 'non_zero', 'amount', amount = 0 FROM ledger
  UNION ALL
  SELECT 'sign', 'amount',
         amount < 0 AND category = 'Revenue'
           AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
         OR amount > 0 AND transaction_type IN ('Refund', 'Downgrade')
         OR amount > 0 AND category <> 'Revenue'
           AND category IN (SELECT allowed_value FROM field_domains WHERE column_name = 'category')
  FROM ledger
  UNION ALL
  SELECT 'plan_required', 'subscription_plan', subscription_plan IS NULL OR subscription_plan NOT IN
           (SELECT allowed_value FROM field_domains WHERE column_name = 'subscription_plan')
  FROM ledger WHERE transaction_type = 'Subscription'
  UNION ALL
  SELECT 'not_future', 'timestamp', timestamp > TIMESTAMPTZ '2025-05-20 00:00:00+00' FROM ledger
  UNION ALL
  SELECT 'timeliness', 'created_at', created_at > timestamp + INTERVAL 24 HOUR
  FROM ledger WHERE created_at IS NOT NULL
), rules (rule, column_name) AS (
  SELECT 'completeness', unnest(['transaction_id', 'timestamp', 'customer_id', 'amount',
                                 'transaction_type', 'category', 'payment_status'])
  UNION ALL
  SELECT 'domain', unnest(['transaction_type', 'subscription_plan', 'category', 'region',
                           'payment_status', 'customer_type'])
  UNION ALL
  VALUES ('unique', 'transaction_id'), ('non_zero', 'amount'), ('sign', 'amount'),
         ('plan_required', 'subscription_plan'), ('not_future', 'timestamp'),
         ('timeliness', 'created_at')
)
SELECT rules.rule, rules.column_name, count(checks.rule) AS checked_rows,
       count(*) FILTER (broken) AS violations
FROM rules LEFT JOIN checks ON checks.rule = rules.rule AND checks.column_name = rules.column_name
GROUP BY ALL
