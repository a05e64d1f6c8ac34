WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', timestamp)::DATE AS month
  FROM ledger WHERE transaction_type = 'Subscription'
), monthly AS (
  SELECT now.month, count(*) AS current_customers,
         (SELECT count(*) FROM active WHERE month = now.month - INTERVAL 1 MONTH)
           AS previous_customers,
         count(was.month) AS retained_customers
  FROM active AS now LEFT JOIN active AS was
    ON was.customer_id = now.customer_id AND was.month = now.month - INTERVAL 1 MONTH
  GROUP BY now.month
)
SELECT month, current_customers, previous_customers,
       current_customers - retained_customers AS churned_customers,
       round(10000 * churned_customers / previous_customers) / 100 AS churn_rate_pct,
       previous_customers - retained_customers AS departed_customers,
       round(10000 * departed_customers / previous_customers) / 100 AS departure_rate_pct
FROM monthly
WHERE previous_customers > 0
ORDER BY month
