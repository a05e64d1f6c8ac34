SELECT customer_type, region,
       count(DISTINCT customer_id) AS customer_count,
       sum(amount) AS total_revenue,
       total_revenue::DOUBLE / customer_count AS avg_revenue_per_customer
FROM ledger
WHERE category = 'Revenue'
GROUP BY customer_type, region
