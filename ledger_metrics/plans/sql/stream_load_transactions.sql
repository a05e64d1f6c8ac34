WITH typed AS (
  SELECT *,
         if(regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                         || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?'),
            try_cast(timestamp AS TIMESTAMPTZ), NULL) AS instant,
         if(regexp_full_match(amount, '[+-]?[0-9]{1,15}([.][0-9]+)?'),
            try_cast(amount AS DECIMAL(18, 2)), NULL) AS money
  FROM (SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM ledger_staging)
)
SELECT date_trunc('month', instant)::DATE AS month, count(*) AS rows_loaded,
       count(DISTINCT customer_id) AS customer_count, sum(money) AS amount_loaded
FROM typed
WHERE transaction_id <> '' AND customer_id <> '' AND instant IS NOT NULL AND money IS NOT NULL
GROUP BY ALL
