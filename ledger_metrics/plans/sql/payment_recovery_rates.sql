WITH tries AS (
  SELECT *, payment_status = 'Failed' AS is_failed,
         payment_status = 'Failed' AND EXISTS (
           FROM ledger AS retry
           WHERE retry.transaction_id = 'RETRY_' || split_part(ledger.transaction_id, '_', -1)
             AND retry.payment_status = 'Completed'
             AND retry.timestamp BETWEEN ledger.timestamp + INTERVAL 24 HOUR
                                     AND ledger.timestamp + INTERVAL 168 HOUR) AS is_recovered
  FROM ledger
  WHERE category = 'Revenue' AND amount > 0 AND NOT starts_with(transaction_id, 'RETRY_')
)
SELECT date_trunc('month', timestamp)::DATE AS month, region, count(*) AS attempts,
       count(*) FILTER (is_failed) AS failed,
       sum(if(is_failed, amount, 0)) AS failed_amount,
       count(*) FILTER (is_recovered) AS recovered,
       sum(if(is_recovered, amount, 0)) AS recovered_amount,
       round(10000 * recovered / nullif(failed, 0)) / 100 AS recovery_rate_pct
FROM tries
GROUP BY month, region
