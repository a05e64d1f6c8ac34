WITH billed AS (
  SELECT customer_id, timestamp::DATE AS day FROM ledger WHERE transaction_type = 'Subscription'
), cohorts AS (
  SELECT customer_id, min(day) AS cohort_day FROM billed GROUP BY ALL
), sizes AS (
  SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY ALL
), active AS (
  SELECT cohort_day, strftime(cohort_day, '%Y-%m') AS cohort_month,
         date_diff('month', cohort_day, day) AS months_since_first,
         count(DISTINCT customer_id) AS active_customers, cohort_size
  FROM billed JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_day)
  GROUP BY ALL
)
SELECT *, round(10000 * active_customers / cohort_size) / 100 AS retention_rate
FROM active
WHERE months_since_first <= 12
ORDER BY cohort_day, months_since_first
