SELECT phone_number, count(DISTINCT email) AS email_count, list_sort(list(DISTINCT email)) AS emails, count(*) AS txn_count
FROM txn_store GROUP BY phone_number HAVING count(DISTINCT email) >= 2
