SELECT date_trunc('month', timestamp)::DATE AS month,
       sum(amount) AS mrr,
       sum(amount) FILTER (category = 'Revenue') AS mrr_revenue,
       sum(amount) FILTER (category = 'Revenue' AND payment_status = 'Completed') AS mrr_completed
FROM ledger
WHERE transaction_type = 'Subscription'
GROUP BY ALL
ORDER BY month
