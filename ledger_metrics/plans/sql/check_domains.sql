WITH labels AS (
  SELECT column_name, value, customer_id, timestamp
  FROM ledger UNPIVOT (value FOR column_name IN (
    transaction_type, subscription_plan, category, region, payment_status, customer_type))
)
SELECT column_name, value, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM labels
WHERE NOT EXISTS (
  FROM field_domains AS d WHERE d.column_name = labels.column_name AND allowed_value = value)
GROUP BY ALL
