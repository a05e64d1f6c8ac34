SELECT customer_type, count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
FROM ledger
WHERE category = 'Revenue' AND region = 'US'
GROUP BY ALL
