SELECT id, {{loan_columns}}, NULL::TIMESTAMP AS last_changed_at
FROM loans WHERE id NOT IN (SELECT id FROM loan_changes)
UNION ALL
SELECT id, {{loan_columns}}, changed_at
FROM ({{winning_changes}}) WHERE NOT is_deleted
