SELECT date_trunc('month', timestamp)::DATE AS month, payment_status,
       count(*) AS transaction_count, sum(greatest(amount, 0)) AS inflow,
       sum(greatest(-amount, 0)) AS outflow, sum(amount) AS net
FROM ledger
GROUP BY ALL
