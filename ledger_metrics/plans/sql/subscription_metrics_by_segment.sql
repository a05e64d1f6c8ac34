WITH booked AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS month
  FROM ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
), active AS (
  SELECT DISTINCT customer_id, month FROM booked
), standing AS (
  SELECT *,
         NOT EXISTS (FROM active WHERE customer_id = now.customer_id AND month < now.month) AS is_new,
         EXISTS (FROM active WHERE customer_id = now.customer_id
                               AND month = now.month - INTERVAL 1 MONTH) AS is_retained
  FROM active AS now
), segmented AS (
  FROM booked UNPIVOT INCLUDE NULLS (
    segment FOR dimension IN (customer_type, region, subscription_plan))
)
SELECT dimension, segment, month, sum(amount) AS mrr,
       count(DISTINCT customer_id) AS active_customers, mrr::DOUBLE / active_customers AS arpu,
       count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (is_retained) AS retained_customers
FROM segmented JOIN standing USING (customer_id, month)
GROUP BY dimension, segment, month
