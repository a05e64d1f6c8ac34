WITH monthly AS (
  SELECT date_trunc('month', timestamp)::DATE AS month, region,
         sum(if(category = 'Revenue', amount, 0)) AS total_revenue,
         sum(if(amount < 0 AND category IN
                  ('Infrastructure Cost', 'Customer Support', 'Operational Expense'),
                -amount, 0)) AS total_cogs,
         sum(if(category = 'Revenue' AND transaction_type IN
                  ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on'),
                amount, 0)) AS growth_mrr,
         sum(if(category = 'Revenue' AND transaction_type IN ('Refund', 'Downgrade'),
                abs(amount), 0)) AS loss_mrr
  FROM ledger
  GROUP BY ALL
)
SELECT month, region, total_revenue, total_cogs,
       round(1000000 * (total_revenue - total_cogs) / nullif(100 * total_revenue, 0)) / 100
         AS gross_margin_pct,
       growth_mrr, loss_mrr,
       round(10000 * growth_mrr / nullif(100 * loss_mrr, 0)) / 100 AS quick_ratio
FROM monthly
