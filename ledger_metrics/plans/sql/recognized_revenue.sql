WITH revenue AS (
  SELECT *, if(transaction_type IN ('Subscription', 'Refund'), amount, 0) AS earned
  FROM ledger WHERE category = 'Revenue'
)
SELECT date_trunc('month', timestamp)::DATE AS recognition_month, subscription_plan,
       sum(earned) AS recognized_revenue,
       sum(if(payment_status = 'Completed', earned, 0)) AS recognized_completed
FROM revenue
GROUP BY ALL
ORDER BY recognition_month, subscription_plan NULLS FIRST
