WITH monthly AS (
  SELECT date_trunc('month', timestamp)::DATE AS month,
         sum(amount) FILTER (transaction_type IN ('Subscription', 'One-Time Purchase'))
           AS new_revenue,
         sum(amount) FILTER (transaction_type IN ('Upgrade', 'Add-on')) AS expansion_revenue,
         sum(abs(amount)) FILTER (transaction_type = 'Refund') AS churn_revenue,
         sum(abs(amount)) FILTER (transaction_type = 'Downgrade') AS contraction_revenue
  FROM ledger
  WHERE category = 'Revenue'
  GROUP BY ALL
)
SELECT *, new_revenue + expansion_revenue AS growth_mrr,
       churn_revenue + contraction_revenue AS loss_mrr,
       round(10000 * growth_mrr / nullif(100 * loss_mrr, 0)) / 100 AS quick_ratio
FROM monthly
WHERE growth_mrr IS NOT NULL AND loss_mrr IS NOT NULL
ORDER BY month
