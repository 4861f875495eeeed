SELECT selection_id, shown.*
FROM selections
JOIN ({{shown_loans}}) shown
  ON (grades IS NULL OR list_contains(grades, grade))
 AND (statuses IS NULL OR list_contains(statuses, loan_status))
