SELECT customer_id, customer_type, sum(amount) AS total_revenue,
       min(timestamp)::DATE AS first_date, max(timestamp)::DATE AS last_date,
       last_date - first_date AS days_active
FROM ledger
WHERE category = 'Revenue'
  AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
GROUP BY customer_id, customer_type
