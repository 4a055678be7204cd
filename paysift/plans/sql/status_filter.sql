SELECT * FROM txn_store WHERE status = 'Failed'
