WITH typed AS (
  SELECT *,
         if(regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                         || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?'),
            try_cast(timestamp AS TIMESTAMPTZ), NULL) AS instant,
         if(regexp_full_match(amount, '[+-]?[0-9]{1,15}([.][0-9]+)?'),
            try_cast(amount AS DECIMAL(18, 2)), NULL) AS money
  FROM ledger_staging
), facts AS (
  SELECT *, date_trunc('month', instant)::DATE AS month
  FROM typed
  WHERE transaction_id <> '' AND customer_id <> '' AND instant IS NOT NULL AND money IS NOT NULL
), billed AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort
  FROM facts WHERE transaction_type = 'Subscription'
), monthly AS (
  SELECT count(DISTINCT customer_id) AS customers, sum(money) AS money FROM billed GROUP BY month
), cohorts AS (
  SELECT count(DISTINCT customer_id) AS customers
  FROM billed WHERE date_diff('month', cohort, month) <= 12 GROUP BY cohort, month
), segments AS (
  SELECT count(DISTINCT customer_id) AS customers, sum(money) AS money
  FROM facts WHERE category = 'Revenue' GROUP BY customer_type, region
)
SELECT 'fact_transactions' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_total, sum(money) AS amount_total
FROM facts
UNION ALL
SELECT 'monthly_metrics', count(*), coalesce(sum(customers), 0)::BIGINT, sum(money) FROM monthly
UNION ALL
SELECT 'cohort_retention', count(*), coalesce(sum(customers), 0)::BIGINT, NULL FROM cohorts
UNION ALL
SELECT 'customer_segments', count(*), coalesce(sum(customers), 0)::BIGINT, sum(money) FROM segments
