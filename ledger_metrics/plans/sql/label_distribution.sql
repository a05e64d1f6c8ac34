SELECT column_name, value, count(*) AS row_count
FROM ledger UNPIVOT (value FOR column_name IN (customer_type, subscription_plan))
GROUP BY ALL
ORDER BY column_name, row_count DESC
