WITH failures AS (
  SELECT *, 'RETRY_' || split_part(transaction_id, '_', -1) AS expected_id
  FROM ledger WHERE payment_status = 'Failed'
), matched AS (
  SELECT *, (SELECT min(retry.timestamp) FROM ledger AS retry
             WHERE retry.transaction_id = expected_id AND retry.payment_status = 'Completed'
               AND retry.timestamp BETWEEN failures.timestamp + INTERVAL 24 HOUR
                                       AND failures.timestamp + INTERVAL 168 HOUR) AS recovered_at
  FROM failures
)
SELECT transaction_id, customer_id, amount, timestamp AS failed_at,
       if(recovered_at IS NULL, NULL, expected_id) AS retry_id,
       ((epoch_us(recovered_at) - epoch_us(timestamp)) // 86400000000)::INTEGER AS days_to_recover
FROM matched
