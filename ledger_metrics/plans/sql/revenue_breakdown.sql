SELECT customer_type, region, subscription_plan,
       grouping(customer_type, region, subscription_plan)::INTEGER AS grouping_id,
       count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
FROM ledger
WHERE category = 'Revenue'
GROUP BY CUBE (customer_type, region, subscription_plan)
HAVING count(*) > 0
