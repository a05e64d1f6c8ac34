WITH monthly AS (
  SELECT date_trunc('month', timestamp)::DATE AS month,
         sum(amount) FILTER (category = 'Revenue') AS total_revenue,
         sum(-amount) FILTER (amount < 0 AND category IN
           ('Infrastructure Cost', 'Customer Support', 'Operational Expense')) AS total_cogs
  FROM ledger
  GROUP BY ALL
)
SELECT *, total_revenue - total_cogs AS gross_profit,
       round(1000000 * gross_profit / nullif(100 * total_revenue, 0)) / 100 AS gross_margin_pct
FROM monthly
WHERE total_revenue IS NOT NULL AND total_cogs IS NOT NULL
ORDER BY month
