WITH customers AS (
  SELECT year(timestamp)::INTEGER AS year, customer_type, customer_id, sum(amount) AS revenue
  FROM ledger
  WHERE category = 'Revenue' AND payment_status = 'Completed'
  GROUP BY ALL
), ranked AS (
  SELECT *, (row_number() OVER largest_first)::INTEGER AS position,
         sum(revenue) OVER largest_first AS running,
         nullif(sum(revenue) OVER (PARTITION BY year, customer_type), 0) AS whole
  FROM customers
  WINDOW largest_first AS (PARTITION BY year, customer_type ORDER BY revenue DESC, customer_id)
)
SELECT year, customer_type, position, customer_id, revenue,
       round(1000000 * revenue / (100 * whole)) / 100 AS share_pct,
       round(1000000 * running / (100 * whole)) / 100 AS cumulative_share_pct
FROM ranked
WHERE position <= 10
