WITH firsts AS (
  SELECT date_trunc('month', min(timestamp))::DATE AS month
  FROM ledger WHERE transaction_type = 'Subscription' GROUP BY customer_id
), spend AS (
  SELECT date_trunc('month', timestamp)::DATE AS month, sum(abs(amount)) AS marketing_expense
  FROM ledger WHERE category = 'Marketing Cost' GROUP BY ALL
)
SELECT month, marketing_expense, count(*) AS new_customer_count,
       marketing_expense::DOUBLE / count(*) AS cac
FROM spend JOIN firsts USING (month)
GROUP BY month, marketing_expense
ORDER BY month
