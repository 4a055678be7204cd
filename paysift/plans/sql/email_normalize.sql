SELECT file_id, line_no, lower(trim(email, ' ')) AS email_norm FROM txn_landing
