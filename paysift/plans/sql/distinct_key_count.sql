SELECT count(DISTINCT transaction_id) AS distinct_keys FROM txn_landing
