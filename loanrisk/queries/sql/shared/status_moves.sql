SELECT id,
       lag(status) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id) AS from_status,
       status AS to_status
FROM (SELECT *, CASE WHEN NOT is_deleted THEN loan_status END AS status FROM ({{status_entries}}))
QUALIFY from_status IS NOT NULL AND to_status IS NOT NULL
