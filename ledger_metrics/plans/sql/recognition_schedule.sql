WITH collected AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS collection_month,
         if(subscription_plan IN ('Enterprise', 'Custom'), 12, 1) AS term
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
)
SELECT collection_month, transaction_id, customer_id,
       (collection_month + to_months(unnest(range(term))::INTEGER))::DATE AS recognition_month,
       amount::DOUBLE / term AS recognized_amount
FROM collected
