SELECT count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids, count(*) = count(DISTINCT transaction_id) AS unique_ok FROM txn_store
