WITH dated AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS month FROM ledger
), totals AS (
  SELECT month,
         sum(amount) FILTER (category = 'Revenue') AS revenue,
         sum(amount) FILTER (amount < 0 AND category IN
           ('Infrastructure Cost', 'Customer Support', 'Operational Expense')) AS costs,
         sum(abs(amount)) FILTER (category = 'Marketing Cost') AS marketing
  FROM dated GROUP BY month
), flows AS (
  SELECT month,
         sum(amount) FILTER (transaction_type IN ('Subscription', 'One-Time Purchase'))
           + sum(amount) FILTER (transaction_type IN ('Upgrade', 'Add-on')) AS gained,
         sum(abs(amount)) FILTER (transaction_type = 'Refund')
           + sum(abs(amount)) FILTER (transaction_type = 'Downgrade') AS lost
  FROM dated WHERE category = 'Revenue' GROUP BY month
), billed AS (
  SELECT customer_id, month, sum(amount) AS amount,
         month = min(month) OVER (PARTITION BY customer_id) AS is_new
  FROM dated WHERE transaction_type = 'Subscription' GROUP BY customer_id, month
), booked AS (
  SELECT customer_id, month, sum(amount) AS amount
  FROM dated WHERE transaction_type = 'Subscription' AND category = 'Revenue' GROUP BY ALL
), subscribers AS (
  SELECT now.month, sum(now.amount) AS mrr, count(*) AS active_customers,
         count(*) FILTER (now.is_new) AS newcomers, count(*) - count(was.month) AS arrivals,
         (SELECT count(*) FROM billed WHERE month = now.month - INTERVAL 1 MONTH) AS last_month
  FROM billed AS now LEFT JOIN billed AS was
    ON was.customer_id = now.customer_id AND was.month = now.month - INTERVAL 1 MONTH
  GROUP BY now.month
), bookings AS (
  SELECT now.month, 12 * sum(now.amount) AS arr, avg(now.amount) AS arpu,
         round(10000 * count(was.month) / count(*)) / 100 AS retention_rate,
         round(1000000 * sum(now.amount) FILTER (year_ago.month IS NOT NULL)
               / nullif(100 * sum(year_ago.amount), 0)) / 100 AS net_revenue_retention
  FROM booked AS now
  LEFT JOIN booked AS was
    ON was.customer_id = now.customer_id AND was.month = now.month - INTERVAL 1 MONTH
  LEFT JOIN booked AS year_ago
    ON year_ago.customer_id = now.customer_id AND year_ago.month = now.month - INTERVAL 12 MONTH
  GROUP BY now.month
)
SELECT month, mrr, active_customers, arr, arpu, retention_rate,
       round(10000 * arrivals / nullif(last_month, 0)) / 100 AS churn_rate_pct,
       marketing::DOUBLE / nullif(newcomers, 0) AS cac,
       round(1000000 * (revenue + costs) / nullif(100 * revenue, 0)) / 100 AS gross_margin_pct,
       net_revenue_retention,
       round(10000 * gained / nullif(100 * lost, 0)) / 100 AS quick_ratio
FROM totals
LEFT JOIN flows USING (month)
LEFT JOIN subscribers USING (month)
LEFT JOIN bookings USING (month)
