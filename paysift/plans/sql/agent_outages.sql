-- Failed rows between two other rows of the agent share the number of other rows before them.
WITH told AS (
  SELECT *, coalesce(status = 'Failed', false) AS failed,
         count(*) FILTER (WHERE NOT coalesce(status = 'Failed', false))
           OVER (PARTITION BY agent_name ORDER BY created_at, transaction_id) AS run
  FROM txn_store WHERE created_at IS NOT NULL
)
SELECT agent_name, first(transaction_id ORDER BY created_at, transaction_id) AS first_id, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS failed_count, count(DISTINCT email) AS user_count
FROM told WHERE failed GROUP BY agent_name, run HAVING count(*) > 2
