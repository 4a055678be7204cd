WITH n AS (SELECT agent_name, lower(trim(agent_name, ' ')) AS canonical, count(*) AS c FROM txn_store WHERE agent_name IS NOT NULL GROUP BY ALL)
SELECT canonical, list_sort(list(agent_name)) AS variants, sum(c) AS txn_count FROM n GROUP BY canonical HAVING count(*) >= 2
