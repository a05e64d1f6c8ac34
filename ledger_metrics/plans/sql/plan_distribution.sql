WITH plans AS (
  SELECT date_trunc('month', timestamp)::DATE AS month, subscription_plan,
         count(DISTINCT customer_id) AS customer_count, sum(amount) AS mrr
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  GROUP BY ALL
)
SELECT *, round(1000000 * mrr / nullif(100 * sum(mrr) OVER (PARTITION BY month), 0)) / 100
            AS mrr_share_pct
FROM plans
