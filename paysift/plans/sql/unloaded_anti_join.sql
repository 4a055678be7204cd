SELECT * FROM txn_landing WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM txn_store)
