SELECT transaction_id, timestamp, customer_id, amount, subscription_plan,
       if(subscription_plan IS NULL, 'missing_plan', 'unknown_plan') AS problem
FROM ledger
WHERE transaction_type = 'Subscription' AND NOT EXISTS (
  FROM field_domains WHERE column_name = 'subscription_plan' AND allowed_value = subscription_plan)
