SELECT agent_name, CAST(sum(amount) AS DECIMAL(22,2)) AS total_transaction_amount
FROM txn_store
WHERE status = 'Success' AND created_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 365 DAY
GROUP BY agent_name
ORDER BY total_transaction_amount DESC NULLS FIRST, agent_name ASC NULLS FIRST
LIMIT 50
