WITH r AS (SELECT * FROM fraud_reports WHERE transaction_id IN (SELECT transaction_id FROM txn_store)),
v AS (SELECT transaction_id, is_fraud FROM r WHERE is_fraud IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1)
SELECT s.agent_name, count(*) AS txn_count, count(v.is_fraud) AS labelled, count(*) FILTER (WHERE v.is_fraud) AS fraud
FROM txn_store s LEFT JOIN v USING (transaction_id) GROUP BY s.agent_name
