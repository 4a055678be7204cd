SELECT * FROM txn_store WHERE created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 365 DAY
