SELECT row_number() OVER (ORDER BY amount DESC NULLS FIRST, transaction_id) AS position, transaction_id, amount FROM txn_store
