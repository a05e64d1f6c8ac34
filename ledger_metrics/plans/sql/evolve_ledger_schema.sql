WITH stored AS (
  SELECT *, created_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS is_extended FROM ledger
)
SELECT date_trunc('month', timestamp)::DATE AS month,
       if(is_extended, 'Q' || quarter(timestamp) || ' ' || year(timestamp), NULL) AS fiscal_period,
       if(is_extended, coalesce(transaction_type = 'Subscription', false), NULL) AS is_recurring,
       count(*) AS row_count, sum(amount) AS total_amount,
       max(updated_at) FILTER (is_extended) AS last_updated_at
FROM stored
GROUP BY ALL
