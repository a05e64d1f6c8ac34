WITH payments AS (
  SELECT row_number() OVER () AS number, * FROM ledger WHERE category = 'Revenue' AND amount > 0
), compared AS (
  SELECT own.number, own.transaction_id, own.timestamp, own.customer_id, own.amount,
         own.transaction_type, own.payment_status, count(*) AS history_payments,
         sum(earlier.amount) AS history_amount, max(earlier.amount) AS history_max
  FROM payments AS own JOIN payments AS earlier USING (customer_id)
  WHERE earlier.payment_status = 'Completed' AND earlier.timestamp < own.timestamp
    AND earlier.timestamp >= own.timestamp - to_hours(365 * 24)
  GROUP BY ALL
)
SELECT * EXCLUDE (number) FROM compared
WHERE history_payments >= 3 AND amount - history_max > history_max
