WITH amounts AS (
  SELECT *, regexp_full_match(amount, '[+-]?[0-9]{1,15}([.][0-9]+)?') AS readable,
         CASE WHEN trim(amount, '+-0.') = '' THEN 0 WHEN amount LIKE '-%' THEN -1 ELSE 1 END AS sign
  FROM ledger_staging WHERE amount <> ''
)
SELECT row_id, 'unreadable' AS rule, amount, false AS exempt FROM amounts WHERE NOT readable
UNION ALL
SELECT row_id, 'zero', amount, coalesce(subscription_plan = 'Free', false)
FROM amounts WHERE readable AND sign = 0
UNION ALL
SELECT row_id, 'excess_decimals', amount, false
FROM amounts WHERE readable AND length(rtrim(split_part(amount, '.', 2), '0')) > 2
UNION ALL
SELECT row_id, 'wrong_sign', amount, false
FROM amounts
WHERE readable AND (
  sign < 0 AND category = 'Revenue'
    AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
  OR sign > 0 AND transaction_type IN ('Refund', 'Downgrade')
  OR sign > 0 AND category IN ('Marketing Cost', 'Operational Expense', 'Infrastructure Cost',
                               'Customer Support', 'R&D', 'Administrative'))
