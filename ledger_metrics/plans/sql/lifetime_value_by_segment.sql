WITH customers AS (
  SELECT customer_type, sum(amount) AS sales, max(timestamp)::DATE - min(timestamp)::DATE AS span
  FROM ledger
  WHERE category = 'Revenue' AND customer_type IS NOT NULL
    AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
  GROUP BY customer_id, customer_type
)
SELECT customer_type, count(*) AS customer_count, avg(sales) AS avg_revenue_per_customer,
       avg(span) FILTER (span > 0) AS avg_lifetime_days,
       avg_revenue_per_customer * avg_lifetime_days / 30 AS estimated_ltv,
       avg(sales / greatest(span / 30, 1)) * avg_lifetime_days / 30 AS monthly_based_ltv
FROM customers
GROUP BY customer_type
HAVING max(span) > 0
ORDER BY estimated_ltv DESC
