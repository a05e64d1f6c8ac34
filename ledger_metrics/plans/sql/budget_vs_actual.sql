WITH planned AS (
  SELECT date_trunc('month', budget_date)::DATE AS month, category, region, sum(amount) AS amount
  FROM budget_lines GROUP BY ALL
), completed AS (
  SELECT date_trunc('month', timestamp)::DATE AS month, category, region, sum(amount) AS amount
  FROM ledger WHERE payment_status = 'Completed' GROUP BY ALL
), compared AS (
  SELECT coalesce(p.month, c.month) AS month, coalesce(p.category, c.category) AS category,
         coalesce(p.region, c.region) AS region, coalesce(p.amount, 0) AS budget,
         coalesce(c.amount, 0) AS actual, actual - budget AS variance
  FROM planned AS p FULL JOIN completed AS c
    ON p.month = c.month AND p.category IS NOT DISTINCT FROM c.category
       AND p.region IS NOT DISTINCT FROM c.region
)
SELECT *, round(1000000 * variance / nullif(100 * abs(budget), 0)) / 100 AS variance_pct,
       sum(variance) OVER (PARTITION BY category, region, year(month) ORDER BY month)
         AS ytd_variance
FROM compared
