WITH customers AS (
  SELECT customer_type, region, customer_id, sum(amount) AS sales
  FROM ledger
  WHERE category = 'Revenue'
    AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
  GROUP BY ALL
)
SELECT customer_type, region, count(*) AS customer_count, sum(sales) AS total_revenue,
       avg(sales) AS avg_revenue_per_customer
FROM customers
GROUP BY ALL
ORDER BY total_revenue DESC
