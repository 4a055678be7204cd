SELECT a.email, a.transaction_id AS first_id, b.transaction_id AS second_id, a.created_at AS first_at, b.created_at AS second_at
FROM txn_store a JOIN txn_store b ON a.email = b.email AND a.created_at < b.created_at
