WITH customers AS (
  SELECT customer_type, customer_id, sum(amount) AS revenue
  FROM ledger
  WHERE category = 'Revenue' AND payment_status = 'Completed'
  GROUP BY ALL
)
SELECT customer_type, sum(revenue) AS total_revenue, count(*) AS customer_count,
       avg(revenue) AS avg_revenue_per_customer
FROM customers
GROUP BY ALL
ORDER BY total_revenue DESC
