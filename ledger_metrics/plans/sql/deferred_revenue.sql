WITH collected AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS collection_month,
         if(subscription_plan IN ('Enterprise', 'Custom'), 12, 1) AS term
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
)
SELECT collection_month,
       sum(amount::DECIMAL(38, 2) * (12 - 12 // term))::DOUBLE / 12 AS deferred_revenue,
       sum(amount::DECIMAL(38, 2) * (12 // term))::DOUBLE / 12 AS current_recognized_revenue
FROM collected
GROUP BY ALL
ORDER BY collection_month
