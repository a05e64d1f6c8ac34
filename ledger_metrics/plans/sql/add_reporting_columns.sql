SELECT * EXCLUDE (created_at, updated_at),
       coalesce(transaction_type = 'Subscription', false) AS is_recurring,
       'Q' || quarter(timestamp) || ' ' || year(timestamp) AS fiscal_period,
       coalesce(created_at, TIMESTAMPTZ '2025-05-20 00:00:00+00') AS created_at,
       coalesce(updated_at, TIMESTAMPTZ '2025-05-20 00:00:00+00') AS updated_at
FROM ledger
