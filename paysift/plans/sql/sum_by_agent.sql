SELECT agent_name, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS txn_count FROM txn_store GROUP BY agent_name
