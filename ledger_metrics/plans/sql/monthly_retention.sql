WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', timestamp)::DATE AS month
  FROM ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
), monthly AS (
  SELECT now.month, count(*) AS current_customers,
         (SELECT count(*) FROM active WHERE month = now.month - INTERVAL 1 MONTH)
           AS previous_customers,
         count(was.month) AS retained_customers
  FROM active AS now LEFT JOIN active AS was
    ON was.customer_id = now.customer_id AND was.month = now.month - INTERVAL 1 MONTH
  GROUP BY now.month
)
SELECT *, round(10000 * retained_customers / current_customers) / 100 AS retention_rate,
       round(10000 * retained_customers / nullif(previous_customers, 0)) / 100
         AS retention_of_previous
FROM monthly
ORDER BY month
