WITH collected AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS collection_month,
         if(subscription_plan IN ('Enterprise', 'Custom'), 12, 1) AS term
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
), shares AS (
  SELECT collection_month, amount::DECIMAL(38, 2) * (12 // term) AS twelfths,
         (collection_month + to_months(unnest(range(term))::INTEGER))::DATE AS recognition_month
  FROM collected
)
SELECT collection_month, recognition_month, sum(twelfths)::DOUBLE / 12 AS recognized_revenue
FROM shares
GROUP BY ALL
