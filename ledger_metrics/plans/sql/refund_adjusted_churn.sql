WITH charges AS (
  SELECT customer_id, timestamp, sum(if(payment_status = 'Refunded', 0, amount)) AS charged
  FROM ledger
  WHERE category = 'Revenue' AND transaction_type = 'Subscription' AND amount > 0
    AND payment_status IS DISTINCT FROM 'Failed'
  GROUP BY ALL
), refunds AS (
  SELECT charges.customer_id, charges.timestamp, sum(abs(amount)) AS refunded
  FROM (FROM ledger WHERE category = 'Revenue' AND transaction_type = 'Refund'
          AND payment_status IN ('Completed', 'Refunded')) AS refund
  ASOF JOIN charges
    ON charges.customer_id = refund.customer_id AND refund.timestamp >= charges.timestamp
  GROUP BY ALL
), billing AS (
  SELECT customer_id, date_trunc('month', timestamp)::DATE AS month,
         bool_or(charged > coalesce(refunded, 0)) AS pays
  FROM charges LEFT JOIN refunds USING (customer_id, timestamp)
  GROUP BY ALL
), payers AS (
  SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM billing WHERE pays
)
SELECT month, count(*) AS previous_customers,
       count(*) FILTER (pays IS NULL) AS lapsed_customers,
       count(*) FILTER (NOT pays) AS refunded_customers,
       round(10000 * (lapsed_customers + refunded_customers) / previous_customers) / 100
         AS churn_rate_pct,
       month + INTERVAL 1 MONTH > (SELECT max(timestamp) FROM ledger) AS is_open
FROM payers LEFT JOIN billing USING (customer_id, month)
WHERE month <= (SELECT max(timestamp) FROM ledger)
GROUP BY month
ORDER BY month
