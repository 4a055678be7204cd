WITH d AS (SELECT CAST(m AS TIMESTAMP) AS as_of FROM generate_series(DATE '2025-02-01', DATE '2026-07-01', INTERVAL 1 MONTH) g(m)),
t AS (SELECT d.as_of, s.agent_name, CAST(sum(s.amount) AS DECIMAL(22,2)) AS total_transaction_amount
      FROM d JOIN txn_store s ON s.status = 'Success' AND s.created_at >= d.as_of - INTERVAL 365 DAY
      GROUP BY d.as_of, s.agent_name)
SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY total_transaction_amount DESC NULLS FIRST, agent_name ASC NULLS FIRST) AS INTEGER) AS position,
       agent_name, total_transaction_amount
FROM t QUALIFY position <= 10
