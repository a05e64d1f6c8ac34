WITH members AS (
  SELECT customer_id, date_trunc('month', min(timestamp))::DATE AS cohort_month
  FROM ledger WHERE transaction_type = 'Subscription' GROUP BY ALL
), spend AS (
  SELECT date_trunc('month', timestamp)::DATE AS month, sum(abs(amount)) AS marketing_expense
  FROM ledger WHERE category = 'Marketing Cost' GROUP BY ALL
), grid AS (
  SELECT cohort_month, count(*) AS cohort_size,
         unnest(generate_series(
           0, date_diff('month', cohort_month, (SELECT max(timestamp)::DATE FROM ledger))
         )) AS months_since_first
  FROM members GROUP BY cohort_month
), earned AS (
  SELECT cohort_month, date_diff('month', cohort_month, timestamp::DATE) AS age,
         sum(amount) AS amount
  FROM ledger JOIN members USING (customer_id)
  WHERE category = 'Revenue' AND payment_status = 'Completed'
  GROUP BY ALL
), curves AS (
  SELECT cohort_month, months_since_first, cohort_size,
         coalesce(marketing_expense, 0) AS marketing_expense,
         (SELECT coalesce(sum(amount), 0) FROM earned
          WHERE cohort_month = grid.cohort_month AND age BETWEEN 0 AND months_since_first)
           AS cumulative_revenue
  FROM grid LEFT JOIN spend ON spend.month = cohort_month
)
SELECT *, cumulative_revenue::DOUBLE / cohort_size AS revenue_per_customer,
       cumulative_revenue >= marketing_expense AS paid_back
FROM curves
