SELECT transaction_id, row_number() OVER history AS version, * EXCLUDE (transaction_id),
       lead(updated_at) OVER history AS superseded_at,
       lead(transaction_id) OVER history IS NULL AS is_current,
       if(lag(transaction_id) OVER history IS NULL, NULL, concat_ws(',',
         if(timestamp IS DISTINCT FROM lag(timestamp) OVER history,
            'timestamp', NULL),
         if(customer_id IS DISTINCT FROM lag(customer_id) OVER history,
            'customer_id', NULL),
         if(amount IS DISTINCT FROM lag(amount) OVER history,
            'amount', NULL),
         if(transaction_type IS DISTINCT FROM lag(transaction_type) OVER history,
            'transaction_type', NULL),
         if(subscription_plan IS DISTINCT FROM lag(subscription_plan) OVER history,
            'subscription_plan', NULL),
         if(category IS DISTINCT FROM lag(category) OVER history,
            'category', NULL),
         if(region IS DISTINCT FROM lag(region) OVER history,
            'region', NULL),
         if(payment_status IS DISTINCT FROM lag(payment_status) OVER history,
            'payment_status', NULL),
         if(customer_type IS DISTINCT FROM lag(customer_type) OVER history,
            'customer_type', NULL)
       )) AS changed_columns
FROM (FROM ledger UNION BY NAME FROM ledger_updates)
WINDOW history AS (
  PARTITION BY transaction_id
  ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST, timestamp, customer_id, amount,
           transaction_type NULLS FIRST, subscription_plan NULLS FIRST, category NULLS FIRST,
           region NULLS FIRST, payment_status NULLS FIRST, customer_type NULLS FIRST,
           created_at NULLS FIRST)
