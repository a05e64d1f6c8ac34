WITH charges AS (
  SELECT transaction_type, amount,
         range(timestamp::DATE, timestamp::DATE + INTERVAL 1 MONTH, INTERVAL 1 DAY) AS covered
  FROM ledger
  WHERE category = 'Revenue' AND transaction_type IN ('Subscription', 'Upgrade', 'Downgrade')
), daily AS (
  SELECT transaction_type, amount::DOUBLE / len(covered) AS share, unnest(covered) AS day
  FROM charges
)
SELECT date_trunc('month', day)::DATE AS month,
       fsum(if(transaction_type = 'Subscription', share, 0)) AS mrr,
       fsum(share) AS mrr_with_plan_changes
FROM daily
GROUP BY ALL
