SELECT * FROM txn_store
