WITH booked AS (
  SELECT translate(trim(transaction_id, ' '),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS reference,
         sum(amount) AS ledger_amount
  FROM ledger
  WHERE category = 'Revenue' AND payment_status = 'Completed' AND amount <> 0
  GROUP BY ALL
), settled AS (
  SELECT translate(trim(transaction_id, ' '),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS reference,
         sum(gross_amount) AS settled_amount
  FROM (SELECT DISTINCT * FROM processor_settlements)
  GROUP BY ALL
)
SELECT reference,
       CASE WHEN settled_amount IS NULL THEN 'not_settled'
            WHEN ledger_amount IS NULL THEN 'not_in_ledger'
            ELSE 'amount_mismatch' END AS problem,
       ledger_amount, settled_amount,
       coalesce(settled_amount, 0) - coalesce(ledger_amount, 0) AS difference
FROM booked FULL JOIN settled USING (reference)
WHERE ledger_amount IS DISTINCT FROM settled_amount
