SELECT date_trunc('month', timestamp)::DATE AS month, 12 * sum(amount) AS arr,
       sum(amount)::DOUBLE / count(DISTINCT customer_id) AS arpu
FROM ledger
WHERE transaction_type = 'Subscription' AND category = 'Revenue'
GROUP BY ALL
ORDER BY month
