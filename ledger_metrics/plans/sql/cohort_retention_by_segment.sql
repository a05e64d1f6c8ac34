WITH billed AS (
  SELECT customer_id, timestamp, date_trunc('month', timestamp)::DATE AS month,
         unnest(['customer_type', 'region', 'subscription_plan']) AS dimension,
         unnest([customer_type, region, subscription_plan]) AS segment
  FROM ledger WHERE transaction_type = 'Subscription'
), cohorts AS (
  SELECT customer_id, dimension, min(month) AS cohort_month,
         first(segment ORDER BY timestamp, segment DESC NULLS LAST) AS segment
  FROM billed GROUP BY customer_id, dimension
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY dimension, segment, cohort_month) AS cohort_size FROM cohorts
)
SELECT dimension, sized.segment, cohort_month,
       date_diff('month', cohort_month, month) AS months_since_first, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       round(10000 * active_customers / cohort_size) / 100 AS retention_rate
FROM sized JOIN billed USING (customer_id, dimension)
WHERE months_since_first <= 12
GROUP BY dimension, sized.segment, cohort_month, months_since_first, cohort_size
