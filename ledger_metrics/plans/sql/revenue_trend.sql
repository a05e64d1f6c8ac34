WITH periods AS (
  SELECT grain, date_trunc(grain, timestamp) AS period, sum(amount) AS revenue
  FROM (SELECT *, unnest(['hour', 'day', 'month', 'quarter', 'year']) AS grain FROM ledger)
  WHERE category = 'Revenue'
  GROUP BY ALL
)
SELECT now.*, was.revenue AS previous_revenue,
       round(1000000 * (now.revenue - was.revenue) / nullif(100 * was.revenue, 0)) / 100
         AS growth_pct
FROM periods AS now LEFT JOIN periods AS was
  ON was.grain = now.grain AND was.period = date_trunc(now.grain, now.period - INTERVAL 1 SECOND)
