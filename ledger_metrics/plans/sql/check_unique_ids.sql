SELECT transaction_id, sum(copies)::BIGINT AS row_count, row_count - 1 AS surplus_rows,
       count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM ledger GROUP BY ALL)
GROUP BY transaction_id
HAVING row_count > 1
