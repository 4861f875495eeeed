WITH entries AS (
    SELECT * FROM ({{status_entries}})
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    SELECT * FROM entries
    WINDOW by_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER by_time
         OR loan_status IS DISTINCT FROM lag(loan_status) OVER by_time
)
SELECT id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to,
       loan_status, valid_to IS NULL AS is_current
FROM starts
QUALIFY NOT is_deleted
