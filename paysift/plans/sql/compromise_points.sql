WITH s AS (SELECT * FROM txn_store WHERE created_at IS NOT NULL),
v AS (SELECT transaction_id, is_fraud FROM fraud_reports WHERE is_fraud IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1),
hit AS (SELECT email, min(created_at) AS fraud_at FROM s JOIN v USING (transaction_id) WHERE is_fraud GROUP BY email)
SELECT agent_name, count(DISTINCT email) FILTER (created_at < fraud_at AND created_at >= fraud_at - INTERVAL 90 DAYS) AS exposed_users,
       count(DISTINCT email) AS users,
       exposed_users / users / ((SELECT count(*) FROM hit) / (SELECT count(DISTINCT email) FROM s)) AS lift
FROM s LEFT JOIN hit USING (email) GROUP BY agent_name HAVING exposed_users > 0
