WITH booked AS (
  SELECT customer_id, date_trunc('month', timestamp)::DATE AS month, sum(amount) AS amount
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  GROUP BY ALL
), cohorts AS (
  SELECT earlier.month AS cohort_month, count(*) AS cohort_customers,
         count(*) - count(later.month) AS churned_customers,
         sum(earlier.amount) AS cohort_initial_revenue,
         coalesce(sum(later.amount), 0) AS cohort_current_revenue
  FROM booked AS earlier LEFT JOIN booked AS later
    ON later.customer_id = earlier.customer_id AND later.month = earlier.month + INTERVAL 12 MONTH
  WHERE date_diff('month', earlier.month, (SELECT max(timestamp)::DATE FROM ledger)) >= 12
  GROUP BY earlier.month
)
SELECT *, round(1000000 * cohort_current_revenue / nullif(100 * cohort_initial_revenue, 0)) / 100
            AS net_revenue_retention
FROM cohorts
