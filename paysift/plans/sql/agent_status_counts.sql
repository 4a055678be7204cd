SELECT agent_name, status, count(*) AS txn_count FROM txn_store GROUP BY ALL
