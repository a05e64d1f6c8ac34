SELECT date_trunc('month', timestamp)::DATE AS month,
       sum(amount) AS mrr,
       count(DISTINCT customer_id) AS active_customers
FROM ledger
WHERE transaction_type = 'Subscription'
GROUP BY ALL
