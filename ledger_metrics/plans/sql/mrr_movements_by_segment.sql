WITH charges AS (
  SELECT customer_id, amount, date_trunc('month', timestamp)::DATE AS month,
         unnest(['customer_type', 'region', 'subscription_plan']) AS dimension,
         unnest([customer_type, region, subscription_plan]) AS segment
  FROM ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
), paying AS (
  SELECT dimension, segment, customer_id, month, sum(amount) AS now
  FROM charges GROUP BY ALL HAVING now <> 0
), paired AS (
  SELECT dimension, segment, customer_id, month,
         coalesce(sum(now), 0) AS now, coalesce(sum(was), 0) AS was
  FROM (FROM paying UNION ALL BY NAME
        SELECT dimension, segment, customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, now AS was
        FROM paying)
  GROUP BY ALL
), judged AS (
  SELECT *,
         (SELECT date_diff('month', max(month), paired.month) FROM paying
          WHERE dimension = paired.dimension AND customer_id = paired.customer_id
            AND month < paired.month) AS gap,
         (dimension, customer_id, month) IN (SELECT (dimension, customer_id, month) FROM paying)
           AS pays
  FROM paired
)
SELECT dimension, segment, month, sum(was) AS opening_mrr,
       sum(if(was = 0 AND gap IS NULL, now, 0)) AS new_mrr,
       sum(if(was = 0 AND gap > 1, now, 0)) AS reactivation_mrr,
       sum(if(was <> 0 AND now <> 0, greatest(now - was, 0), 0)) AS expansion_mrr,
       sum(if(was = 0 AND gap = 1, now, 0)) AS transfer_in_mrr,
       sum(if(was <> 0 AND now <> 0, greatest(was - now, 0), 0)) AS contraction_mrr,
       sum(if(now = 0 AND pays, was, 0)) AS transfer_out_mrr,
       sum(if(now = 0 AND NOT pays, was, 0)) AS churned_mrr,
       sum(now) AS closing_mrr
FROM judged
WHERE month <= (SELECT max(timestamp) FROM ledger)
GROUP BY ALL
