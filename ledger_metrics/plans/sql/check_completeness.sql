SELECT row_id, column_name,
       column_name IN ('transaction_id', 'timestamp', 'customer_id', 'amount') AS blocks_load,
       (count(*) OVER (PARTITION BY row_id))::INTEGER AS missing_fields
FROM ledger_staging UNPIVOT INCLUDE NULLS (value FOR column_name IN (
  transaction_id, "timestamp", customer_id, amount, transaction_type, category, payment_status))
WHERE coalesce(value, '') = ''
