SELECT transaction_id, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN CAST(CASE WHEN ((lon + 180) - 360 * floor((lon + 180) / 360)) - 180 = -180 THEN 180 ELSE ((lon + 180) - 360 * floor((lon + 180) / 360)) - 180 END AS DOUBLE) END AS point_lon, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN CAST(CASE WHEN lat > 90 THEN 180 - lat WHEN lat < -90 THEN -180 - lat ELSE lat END AS DOUBLE) END AS point_lat FROM txn_store
