WITH charges AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS month
  FROM ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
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
), shares AS (
  SELECT customer_id, (month + to_months(unnest(range(term))::INTEGER))::DATE AS month, term,
         (100 * amount::DECIMAL(30, 2))::HUGEINT * (12 // term) AS twelfths
  FROM termed
), totals AS (
  SELECT month, sum(twelfths) AS every, sum(if(term = 12, twelfths, 0)) AS yearly,
         count(DISTINCT customer_id) AS active,
         count(DISTINCT customer_id) FILTER (term = 12) AS active_yearly
  FROM shares GROUP BY month
), departures AS (
  SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM shares
  EXCEPT
  SELECT customer_id, month FROM shares
), calendar AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
  FROM charges
)
SELECT month,
       coalesce((every + 6 * sign(every)) // 12, 0)::DECIMAL(30, 0) * 0.01 AS mrr,
       coalesce((yearly + 6) // 12, 0)::DECIMAL(30, 0) * 0.01 AS yearly_mrr,
       coalesce(active, 0) AS active_customers, coalesce(active_yearly, 0) AS yearly_customers,
       (SELECT count(*) FROM departures WHERE month = calendar.month) AS departed_customers
FROM calendar LEFT JOIN totals USING (month)
