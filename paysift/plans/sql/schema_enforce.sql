SELECT file_id, line_no, CASE WHEN length(status) > 10 AND rtrim(substr(status, 11), ' ') = '' THEN substr(status, 1, 10) ELSE status END AS status, CASE WHEN regexp_matches(amount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(12,2)) END AS amount, CASE WHEN regexp_matches(lat, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(lat, ' ') AS DECIMAL(9,6)) END AS lat, CASE WHEN regexp_matches(lon, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(lon, ' ') AS DECIMAL(9,6)) END AS lon, (coalesce(length(transaction_id) > 50 AND rtrim(substr(transaction_id, 51), ' ') <> '', false) OR coalesce(length(agent_name) > 100 AND rtrim(substr(agent_name, 101), ' ') <> '', false) OR coalesce(length(status) > 10 AND rtrim(substr(status, 11), ' ') <> '', false) OR coalesce(length(created_at) > 30 AND rtrim(substr(created_at, 31), ' ') <> '', false) OR coalesce(length(updated_at) > 30 AND rtrim(substr(updated_at, 31), ' ') <> '', false) OR coalesce(length(email) > 100 AND rtrim(substr(email, 101), ' ') <> '', false) OR coalesce(length(phone_number) > 20 AND rtrim(substr(phone_number, 21), ' ') <> '', false) OR (amount IS NOT NULL AND (CASE WHEN regexp_matches(amount, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(12,2)) END) IS NULL) OR (lat IS NOT NULL AND (CASE WHEN regexp_matches(lat, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(lat, ' ') AS DECIMAL(9,6)) END) IS NULL) OR (lon IS NOT NULL AND (CASE WHEN regexp_matches(lon, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$') THEN TRY_CAST(trim(lon, ' ') AS DECIMAL(9,6)) END) IS NULL)) AS violation FROM txn_landing
