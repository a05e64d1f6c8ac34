SELECT transaction_id, customer_id, category,
       NOT regexp_full_match(transaction_id, '(REV|EXP|RETRY)_[0-9A-F]{12}') AS bad_transaction_id,
       NOT regexp_full_match(customer_id, 'CUST_[0-9]{6,11}') AS bad_customer_id,
       category IS NOT NULL
         AND starts_with(transaction_id, if(category = 'Revenue', 'EXP_', 'REV_')) AS prefix_mismatch
FROM ledger
WHERE bad_transaction_id OR bad_customer_id OR prefix_mismatch
