SELECT file_id, line_no, lower(trim(email, ' ')) AS email_norm FROM txn_landing WHERE coalesce(regexp_matches(lower(trim(email, ' ')), '^[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]+$'), false)
