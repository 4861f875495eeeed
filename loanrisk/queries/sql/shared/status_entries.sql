SELECT id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, false AS is_deleted,
       loan_status
FROM loans
UNION
SELECT id, changed_at, change_id, is_deleted, loan_status FROM loan_changes
