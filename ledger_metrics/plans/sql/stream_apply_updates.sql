SELECT * EXCLUDE (update_id), update_id
FROM ledger_updates
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1
