WITH billed AS (
  SELECT customer_id, date_trunc('month', timestamp)::DATE AS month
  FROM ledger WHERE transaction_type = 'Subscription'
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM billed GROUP BY ALL
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL
), active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since_first, cohort_size,
         count(DISTINCT customer_id) AS active_customers
  FROM billed JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
  GROUP BY ALL
)
SELECT *, round(10000 * active_customers / cohort_size) / 100 AS retention_rate
FROM active
WHERE months_since_first <= 12
