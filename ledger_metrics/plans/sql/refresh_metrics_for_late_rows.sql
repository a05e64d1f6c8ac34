WITH billed AS (
  SELECT *, coalesce(created_at < TIMESTAMPTZ '2025-03-01 00:00:00+00', true) AS was_known
  FROM ledger WHERE transaction_type = 'Subscription'
)
SELECT date_trunc('month', timestamp)::DATE AS month,
       sum(if(was_known, amount, 0)) AS mrr_before,
       count(DISTINCT customer_id) FILTER (was_known) AS customers_before,
       sum(amount) AS mrr, count(DISTINCT customer_id) AS active_customers,
       NOT bool_and(was_known) AS refreshed
FROM billed
GROUP BY ALL
