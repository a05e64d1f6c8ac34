WITH tries AS (
  SELECT *, time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(unnest([0, 6, 12, 18]))
              AS period_start
  FROM ledger WHERE category = 'Revenue' AND amount > 0
)
SELECT period_start, region, count(*) AS attempts,
       count(*) FILTER (payment_status = 'Failed') AS failed,
       sum(if(payment_status = 'Failed', amount, 0)) AS failed_amount,
       attempts >= 10 AND 5 * failed >= attempts AS alert
FROM tries
GROUP BY period_start, region
