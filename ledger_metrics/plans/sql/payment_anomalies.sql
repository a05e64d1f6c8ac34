SELECT ledger.*, 1 AS centroid_id
FROM ledger JOIN ledger AS failure USING (amount)
WHERE failure.payment_status = 'Failed'
  AND abs(failure.amount + 170) <= least(abs(failure.amount - 20), abs(failure.amount - 310))
