SELECT count(*) AS row_count, min(timestamp) AS min_ts, max(timestamp) AS max_ts,
       count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (category = 'Revenue') AS revenue_rows,
       count(*) FILTER (category IS DISTINCT FROM 'Revenue') AS expense_rows,
       sum(amount) AS total_amount
FROM ledger
