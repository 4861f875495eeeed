SELECT * EXCLUDE last_changed_at FROM ({{merged_loans}})
