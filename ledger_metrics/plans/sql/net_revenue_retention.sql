WITH booked AS (
  SELECT customer_id, date_trunc('month', timestamp)::DATE AS month, sum(amount) AS amount
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  GROUP BY ALL
), cohorts AS (
  SELECT earlier.month AS cohort_month, 12::BIGINT AS months_since_cohort,
         sum(earlier.amount) AS cohort_initial_revenue, sum(later.amount) AS cohort_current_revenue
  FROM booked AS earlier JOIN booked AS later
    ON later.customer_id = earlier.customer_id AND later.month = earlier.month + INTERVAL 12 MONTH
  GROUP BY earlier.month
)
SELECT *, round(1000000 * cohort_current_revenue / nullif(100 * cohort_initial_revenue, 0)) / 100
            AS net_revenue_retention
FROM cohorts
ORDER BY cohort_month
