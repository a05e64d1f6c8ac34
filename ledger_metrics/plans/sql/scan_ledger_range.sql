SELECT * EXCLUDE (created_at, updated_at)
FROM ledger
WHERE timestamp BETWEEN TIMESTAMPTZ '2024-02-15 00:00:00+00' AND TIMESTAMPTZ '2024-05-15 00:00:00+00'
