WITH winners AS (
  SELECT * EXCLUDE (update_id)
  FROM ledger_updates
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY updated_at DESC, update_id DESC) = 1
), applied AS (
  SELECT * FROM winners
  WHERE NOT EXISTS (
    FROM ledger
    WHERE transaction_id = winners.transaction_id AND updated_at > winners.updated_at)
)
SELECT *, 'unchanged' AS outcome FROM ledger ANTI JOIN applied USING (transaction_id)
UNION ALL
SELECT *, if(transaction_id IN (SELECT transaction_id FROM ledger), 'updated', 'inserted')
FROM applied
