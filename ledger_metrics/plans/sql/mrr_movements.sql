WITH booked AS (
  SELECT customer_id, date_trunc('month', timestamp)::DATE AS month, sum(amount) AS amount
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  GROUP BY ALL
), calendar AS (
  SELECT unnest(generate_series(min(month), (SELECT max(timestamp)::DATE FROM ledger),
                                INTERVAL 1 MONTH))::DATE AS month
  FROM booked
), first_paid AS (
  SELECT customer_id, min(month) AS first_month FROM booked WHERE amount <> 0 GROUP BY ALL
), shifted AS (
  SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, amount FROM booked
), pairs AS (
  SELECT month, first_month, coalesce(booked.amount, 0) AS now, coalesce(shifted.amount, 0) AS was
  FROM booked FULL JOIN shifted USING (customer_id, month) LEFT JOIN first_paid USING (customer_id)
)
SELECT month,
       coalesce(sum(was), 0) AS opening_mrr,
       sum(if(was = 0 AND month = first_month, now, 0)) AS new_mrr,
       sum(if(was = 0 AND month > first_month, now, 0)) AS reactivation_mrr,
       sum(if(was <> 0 AND now <> 0 AND now > was, now - was, 0)) AS expansion_mrr,
       sum(if(was <> 0 AND now <> 0 AND now < was, was - now, 0)) AS contraction_mrr,
       sum(if(now = 0, was, 0)) AS churned_mrr,
       coalesce(sum(now), 0) AS closing_mrr
FROM calendar LEFT JOIN pairs USING (month)
GROUP BY month
