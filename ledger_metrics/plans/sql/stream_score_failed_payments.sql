WITH failures AS (
  SELECT *, [abs(amount - center::DECIMAL(38, 2)) FOR center IN [-170, 20, 310]] AS distances
  FROM ledger WHERE payment_status = 'Failed'
)
SELECT transaction_id, timestamp, customer_id, amount,
       list_position(distances, list_min(distances)) AS centroid_id,
       list_min(distances) AS distance, centroid_id = 1 AS is_anomaly
FROM failures
