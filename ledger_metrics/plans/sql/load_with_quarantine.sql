WITH typed AS (
  SELECT *,
         if(regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                         || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?'),
            try_cast(timestamp AS TIMESTAMPTZ), NULL) AS instant,
         if(regexp_full_match(amount, '[+-]?[0-9]{1,15}([.][0-9]+)?'),
            try_cast(amount AS DECIMAL(18, 2)), NULL) AS money
  FROM ledger_staging
), judged AS (
  SELECT *, CASE WHEN coalesce(transaction_id, '') = '' THEN 'transaction_id'
                 WHEN instant IS NULL THEN 'timestamp'
                 WHEN coalesce(customer_id, '') = '' THEN 'customer_id'
                 WHEN money IS NULL THEN 'amount' END AS reject_reason
  FROM typed
)
SELECT row_id, reject_reason, transaction_id,
       if(reject_reason IS NULL, instant, NULL) AS timestamp, customer_id,
       if(reject_reason IS NULL, money, NULL) AS amount,
       transaction_type, subscription_plan, category, region, payment_status, customer_type
FROM judged
