SELECT count(*) AS row_count,
       count(*) FILTER (coalesce(transaction_id, '') = '') AS null_transaction_id,
       count(*) FILTER (coalesce(timestamp, '') = '') AS null_timestamp,
       count(*) FILTER (coalesce(customer_id, '') = '') AS null_customer_id,
       count(*) FILTER (coalesce(amount, '') = '') AS null_amount,
       count(*) - count(*) FILTER (transaction_id <> '' AND timestamp <> '' AND amount <> '')
         AS null_count
FROM ledger_staging
