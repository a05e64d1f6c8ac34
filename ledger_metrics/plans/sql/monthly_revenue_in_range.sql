SELECT date_trunc('month', timestamp)::DATE AS month, sum(amount) AS revenue
FROM ledger
WHERE category = 'Revenue'
  AND timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND timestamp <= TIMESTAMPTZ '2023-12-31 00:00:00+00'
GROUP BY ALL
ORDER BY month
