SELECT date_trunc('month', timestamp)::DATE AS txn_month, region, customer_type, transaction_type,
       count(*) AS row_count, sum(amount) AS total_amount,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM ledger
GROUP BY ALL
