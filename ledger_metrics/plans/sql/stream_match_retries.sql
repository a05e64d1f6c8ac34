SELECT DISTINCT failure.transaction_id, failure.customer_id, failure.amount,
       failure.timestamp AS failed_at, retry.transaction_id AS retry_id,
       retry.timestamp AS recovered_at
FROM ledger AS failure JOIN ledger AS retry
  ON retry.transaction_id = 'RETRY_' || split_part(failure.transaction_id, '_', -1)
WHERE failure.payment_status = 'Failed' AND retry.payment_status = 'Completed'
  AND retry.timestamp BETWEEN failure.timestamp + INTERVAL 24 HOUR
                          AND failure.timestamp + INTERVAL 168 HOUR
