-- Both versions side by side; a row stays when an id is missing on one side or any value differs.
SELECT coalesce(n.transaction_id, o.transaction_id) AS transaction_id,
       CASE WHEN o.transaction_id IS NULL THEN 'added' WHEN n.transaction_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.transaction_id IS NOT NULL AND n.transaction_id IS NOT NULL THEN concat_ws(',',
         CASE WHEN o.agent_name IS DISTINCT FROM n.agent_name THEN 'agent_name' END,
         CASE WHEN o.amount IS DISTINCT FROM n.amount THEN 'amount' END,
         CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
         CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
         CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END,
         CASE WHEN o.lat IS DISTINCT FROM n.lat THEN 'lat' END,
         CASE WHEN o.lon IS DISTINCT FROM n.lon THEN 'lon' END,
         CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
         CASE WHEN o.phone_number IS DISTINCT FROM n.phone_number THEN 'phone_number' END) END AS changed_columns,
       o.agent_name AS old_agent_name, n.agent_name AS new_agent_name,
       o.amount AS old_amount, n.amount AS new_amount,
       o.status AS old_status, n.status AS new_status,
       o.created_at AS old_created_at, n.created_at AS new_created_at,
       o.updated_at AS old_updated_at, n.updated_at AS new_updated_at,
       o.lat AS old_lat, n.lat AS new_lat,
       o.lon AS old_lon, n.lon AS new_lon,
       o.email AS old_email, n.email AS new_email,
       o.phone_number AS old_phone_number, n.phone_number AS new_phone_number
FROM txn_store_prior o FULL JOIN txn_store n ON o.transaction_id = n.transaction_id
WHERE o.transaction_id IS NULL OR n.transaction_id IS NULL
   OR o.agent_name IS DISTINCT FROM n.agent_name
   OR o.amount IS DISTINCT FROM n.amount
   OR o.status IS DISTINCT FROM n.status
   OR o.created_at IS DISTINCT FROM n.created_at
   OR o.updated_at IS DISTINCT FROM n.updated_at
   OR o.lat IS DISTINCT FROM n.lat
   OR o.lon IS DISTINCT FROM n.lon
   OR o.email IS DISTINCT FROM n.email
   OR o.phone_number IS DISTINCT FROM n.phone_number
