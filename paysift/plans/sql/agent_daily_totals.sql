SELECT agent_name, CAST(created_at AS DATE) AS day, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS txn_count
FROM txn_store WHERE status = 'Success' AND created_at IS NOT NULL GROUP BY ALL
