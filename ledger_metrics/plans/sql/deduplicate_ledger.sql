SELECT *
FROM ledger
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY updated_at DESC NULLS LAST, timestamp DESC, customer_id DESC, amount DESC,
           transaction_type DESC NULLS LAST, subscription_plan DESC NULLS LAST,
           category DESC NULLS LAST, region DESC NULLS LAST, payment_status DESC NULLS LAST,
           customer_type DESC NULLS LAST, created_at DESC NULLS LAST) = 1
