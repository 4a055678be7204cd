SELECT file_id, line_no, CASE WHEN regexp_matches(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN TRY_CAST(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3) <> '' THEN '.' || substr(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3), 1, 6) ELSE '' END AS TIMESTAMP) END AS created_ts, CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3) <> '' THEN '.' || substr(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3), 1, 6) ELSE '' END AS TIMESTAMP) END AS updated_ts, created_at IS NOT NULL AND (CASE WHEN regexp_matches(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN TRY_CAST(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3) <> '' THEN '.' || substr(regexp_extract(created_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3), 1, 6) ELSE '' END AS TIMESTAMP) END) IS NULL AS created_bad, updated_at IS NOT NULL AND (CASE WHEN regexp_matches(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN TRY_CAST(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 2), ''), '00:00:00') || CASE WHEN regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3) <> '' THEN '.' || substr(regexp_extract(updated_at, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$', 3), 1, 6) ELSE '' END AS TIMESTAMP) END) IS NULL AS updated_bad FROM txn_landing
