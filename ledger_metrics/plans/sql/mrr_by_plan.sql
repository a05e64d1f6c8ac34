SELECT subscription_plan, sum(amount) AS mrr
FROM ledger
WHERE transaction_type = 'Subscription' AND strftime(timestamp, '%Y-%m') = '2023-05'
GROUP BY ALL
