WITH s AS (SELECT * FROM txn_store WHERE created_at IS NOT NULL),
told AS (  -- each transaction's verdict as it stood at another one's time
  SELECT t.transaction_id, p.transaction_id AS fraud_id, p.email = t.email AS own, p.agent_name IS NOT DISTINCT FROM t.agent_name AS same_agent
  FROM fraud_reports r JOIN s p USING (transaction_id)
  JOIN s t ON p.created_at < t.created_at AND r.reported_at < t.created_at AND (p.email = t.email OR p.agent_name IS NOT DISTINCT FROM t.agent_name)
  WHERE r.is_fraud IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.transaction_id, p.transaction_id ORDER BY r.reported_at DESC, r.report_id DESC) = 1 AND r.is_fraud),
f AS (SELECT transaction_id, count(*) FILTER (own) AS user_frauds, count(*) FILTER (same_agent) AS agent_frauds FROM told GROUP BY 1),
past AS (
  SELECT t.transaction_id, count(p.transaction_id) AS past_count, max(p.created_at) AS last_at,
         count(*) FILTER (p.created_at >= t.created_at - INTERVAL 24 HOURS) AS day_count,
         sum(p.amount) FILTER (p.created_at >= t.created_at - INTERVAL 720 HOURS) AS month_amount,
         count(*) FILTER (p.transaction_id IS NOT NULL AND p.agent_name IS NOT DISTINCT FROM t.agent_name) = 0 AS new_agent
  FROM s t LEFT JOIN s p ON p.email = t.email AND p.created_at < t.created_at GROUP BY 1)
SELECT past.*, coalesce(user_frauds, 0) AS user_frauds, coalesce(agent_frauds, 0) AS agent_frauds FROM past LEFT JOIN f USING (transaction_id)
