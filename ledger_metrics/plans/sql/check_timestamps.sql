SELECT transaction_id, timestamp, created_at,
       timestamp > TIMESTAMPTZ '2025-05-20 00:00:00+00' AS is_future,
       coalesce(created_at > timestamp + INTERVAL 24 HOUR, false) AS is_late,
       (epoch_us(created_at) - epoch_us(timestamp)) // 1000000 AS lag_seconds
FROM ledger
WHERE is_future OR is_late
