WITH booked AS (
  SELECT translate(trim(transaction_id, ' '),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS reference,
         min(timestamp)::DATE AS paid_on
  FROM ledger
  WHERE category = 'Revenue' AND payment_status = 'Completed' AND amount <> 0
  GROUP BY ALL
), settled AS (
  SELECT translate(trim(transaction_id, ' '),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS reference,
         sum(gross_amount) AS gross, sum(fee_amount) AS fee, max(settled_on) AS settled_on
  FROM (SELECT DISTINCT * FROM processor_settlements)
  GROUP BY ALL
)
SELECT date_trunc('month', paid_on)::DATE AS month, count(*) AS payments,
       sum(gross) AS settled_amount, coalesce(sum(fee), 0) AS fees,
       avg(settled_on - paid_on) AS avg_days_to_settle,
       round(1000000 * fees / nullif(100 * settled_amount, 0)) / 100 AS fee_pct
FROM booked JOIN settled USING (reference)
GROUP BY month
ORDER BY month
