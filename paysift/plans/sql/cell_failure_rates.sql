SELECT CAST(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN CAST(round_even(CAST(CASE WHEN lat > 90 THEN 180 - lat WHEN lat < -90 THEN -180 - lat ELSE lat END AS DECIMAL(18,9)) / 1.5, 0) AS BIGINT) END AS DOUBLE) * 1.5 + 0.0 AS grid_lat, CAST(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN CAST(round_even(CAST(CASE WHEN ((lon + 180) - 360 * floor((lon + 180) / 360)) - 180 = -180 THEN 180 ELSE ((lon + 180) - 360 * floor((lon + 180) / 360)) - 180 END AS DECIMAL(18,9)) / 1.5, 0) AS BIGINT) END AS DOUBLE) * 1.5 + 0.0 AS grid_lon, count(*) AS txn_count, count(*) FILTER (WHERE status = 'Failed') AS failed_count, count(*) FILTER (WHERE status = 'Failed') / count(*) AS failed_share FROM txn_store GROUP BY ALL
