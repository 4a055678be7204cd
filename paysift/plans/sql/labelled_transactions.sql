WITH r AS (SELECT * FROM fraud_reports WHERE transaction_id IN (SELECT transaction_id FROM txn_store)),
v AS (SELECT transaction_id, is_fraud FROM r WHERE is_fraud IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1)
SELECT v.transaction_id, v.is_fraud, count(*) AS report_count, min(r.reported_at) AS first_reported_at
FROM v JOIN r USING (transaction_id) GROUP BY v.transaction_id, v.is_fraud
