WITH charges AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS month
  FROM ledger
  WHERE transaction_type = 'Subscription' AND timestamp < TIMESTAMPTZ '2025-05-01 00:00:00+00'
), medians AS (
  SELECT subscription_plan, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median
  FROM charges WHERE amount > 0 AND subscription_plan IN ('Enterprise', 'Custom')
  GROUP BY ALL
), termed AS (
  SELECT customer_id, month, amount,
         if(amount >= 5 * median::DECIMAL(30, 2) AND NOT EXISTS (
              FROM (SELECT DISTINCT customer_id, month FROM charges) AS other
              WHERE other.customer_id = charges.customer_id
                AND abs(date_diff('month', other.month, charges.month)) = 1), 12, 1) AS term
  FROM charges LEFT JOIN medians USING (subscription_plan)
), spans AS (
  SELECT min(month) AS joined, max(month + to_months(term))::DATE AS first_unpaid
  FROM termed GROUP BY customer_id
), customers AS (
  SELECT year(joined)::INTEGER AS cohort_year,
         date_diff('month', joined, least(first_unpaid, DATE '2025-04-01')) AS lifetime_months,
         first_unpaid <= DATE '2025-04-01' AS has_left
  FROM spans WHERE joined < DATE '2025-04-01'
), steps AS (
  SELECT cohort_year, lifetime_months, count(*) FILTER (has_left) AS left_customers,
         (SELECT count(*) FROM customers
          WHERE cohort_year = step.cohort_year AND lifetime_months >= step.lifetime_months)
           AS customers_at_risk
  FROM customers AS step
  GROUP BY cohort_year, lifetime_months
)
SELECT *, product(1 - left_customers / customers_at_risk)
            OVER (PARTITION BY cohort_year ORDER BY lifetime_months) AS survival
FROM steps
ORDER BY cohort_year, lifetime_months
