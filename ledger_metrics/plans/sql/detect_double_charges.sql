WITH charges AS (
  SELECT customer_id, amount, transaction_id, min(timestamp) AS timestamp
  FROM ledger
  WHERE transaction_type = 'Subscription' AND payment_status = 'Completed' AND amount > 0
  GROUP BY ALL
), gaps AS (
  SELECT *, lag(transaction_id) OVER same_charge AS previous_id,
         epoch_us(timestamp) - epoch_us(lag(timestamp) OVER same_charge) AS micros
  FROM charges
  WINDOW same_charge AS (PARTITION BY customer_id, amount ORDER BY timestamp, transaction_id)
)
SELECT * EXCLUDE (micros), micros // 1000000 AS gap_seconds
FROM gaps
WHERE micros <= 120000000
