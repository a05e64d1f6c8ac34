WITH winners AS (
  SELECT * EXCLUDE (update_id)
  FROM ledger_updates
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1
), applied AS (
  SELECT * FROM winners
  WHERE NOT EXISTS (
    FROM ledger
    WHERE transaction_id = winners.transaction_id AND updated_at > winners.updated_at)
), books AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS month FROM (
    SELECT 'before' AS side, * FROM ledger
    UNION ALL SELECT 'after', * FROM ledger ANTI JOIN applied USING (transaction_id)
    UNION ALL SELECT 'after', * FROM applied)
), billed AS (
  SELECT *, min(month) OVER (PARTITION BY side, customer_id) AS cohort
  FROM books WHERE transaction_type = 'Subscription'
), figures AS (
  SELECT side, 'monthly_metrics' AS table_name, month,
         count(DISTINCT customer_id) AS customers, sum(amount) AS amount
  FROM billed GROUP BY ALL
  UNION ALL BY NAME
  SELECT side, 'cohort_retention' AS table_name, cohort AS month,
         date_diff('month', cohort, billed.month) AS months_since_first,
         count(DISTINCT customer_id) AS customers
  FROM billed WHERE months_since_first <= 12 GROUP BY ALL
  UNION ALL BY NAME
  SELECT side, 'customer_segments' AS table_name, customer_type, region,
         count(DISTINCT customer_id) AS customers, sum(amount) AS amount
  FROM books WHERE category = 'Revenue' GROUP BY ALL
)
SELECT table_name, month, months_since_first, customer_type, region,
       max(customers) FILTER (side = 'before') AS customers_before,
       max(customers) FILTER (side = 'after') AS customers_after,
       max(amount) FILTER (side = 'before') AS amount_before,
       max(amount) FILTER (side = 'after') AS amount_after
FROM figures
GROUP BY ALL
HAVING customers_before IS DISTINCT FROM customers_after
    OR amount_before IS DISTINCT FROM amount_after
