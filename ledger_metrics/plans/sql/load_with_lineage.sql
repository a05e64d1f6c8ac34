WITH typed AS (
  SELECT *,
         if(regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                         || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?'),
            try_cast(timestamp AS TIMESTAMPTZ), NULL) AS instant,
         if(regexp_full_match(amount, '[+-]?[0-9]{1,15}([.][0-9]+)?'),
            try_cast(amount AS DECIMAL(18, 2)), NULL) AS money
  FROM ledger_staging
)
SELECT row_id, transaction_id, instant AS timestamp, customer_id, money AS amount,
       if(received_at < TIMESTAMPTZ '2025-03-01 00:00:00+00', 1, 2)::BIGINT AS load_id,
       if(load_id = 1, '2025-03-01 00:00:00+00', '2025-05-20 00:00:00+00')::TIMESTAMPTZ AS loaded_at,
       received_at AS created_at, received_at AS updated_at,
       received_at > instant + INTERVAL 24 HOUR AS is_late
FROM typed
WHERE transaction_id <> '' AND customer_id <> '' AND instant IS NOT NULL AND money IS NOT NULL
