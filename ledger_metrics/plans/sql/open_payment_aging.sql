WITH latest AS (
  SELECT *, TIMESTAMPTZ '2025-05-20 00:00:00+00' AS as_of
  FROM ledger
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, timestamp DESC, customer_id DESC, amount DESC,
             transaction_type DESC NULLS LAST, subscription_plan DESC NULLS LAST,
             category DESC NULLS LAST, region DESC NULLS LAST, payment_status DESC NULLS LAST) = 1
)
SELECT payment_status, region,
       CASE WHEN timestamp <= as_of - INTERVAL 91 DAY THEN 91
            WHEN timestamp <= as_of - INTERVAL 61 DAY THEN 61
            WHEN timestamp <= as_of - INTERVAL 31 DAY THEN 31
            WHEN timestamp <= as_of - INTERVAL 8 DAY THEN 8
            ELSE 0 END AS min_age_days,
       count(*) AS payments, sum(amount) AS open_amount, min(timestamp) AS oldest_at
FROM latest
WHERE category = 'Revenue' AND amount > 0 AND payment_status IN ('Pending', 'Disputed')
  AND timestamp <= as_of
GROUP BY ALL
