WITH charges AS (
  SELECT customer_id, transaction_id, timestamp, amount
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
    AND amount > 0
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, timestamp ORDER BY transaction_id DESC, amount DESC) = 1
), refunds AS (
  FROM ledger WHERE transaction_type = 'Refund' AND category = 'Revenue'
)
SELECT refund.transaction_id AS refund_id, refund.customer_id, refund.timestamp AS refunded_at,
       abs(refund.amount) AS refund_amount, charge.transaction_id AS charge_id,
       charge.timestamp AS charged_at, charge.amount AS charge_amount,
       coalesce(refund.timestamp < (
         SELECT max(timestamp) FROM charges WHERE customer_id = refund.customer_id
       ), false) AS charged_again
FROM refunds AS refund ASOF LEFT JOIN charges AS charge
  ON charge.customer_id = refund.customer_id AND charge.timestamp <= refund.timestamp
