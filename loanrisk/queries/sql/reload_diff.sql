WITH pairs AS (
    SELECT id,
           CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           list_filter([
               if(o.loan_amnt IS DISTINCT FROM n.loan_amnt, 'loan_amnt', NULL),
               if(o.term IS DISTINCT FROM n.term, 'term', NULL),
               if(o.int_rate IS DISTINCT FROM n.int_rate, 'int_rate', NULL),
               if(o.installment IS DISTINCT FROM n.installment, 'installment', NULL),
               if(o.grade IS DISTINCT FROM n.grade, 'grade', NULL),
               if(o.emp_length IS DISTINCT FROM n.emp_length, 'emp_length', NULL),
               if(o.home_ownership IS DISTINCT FROM n.home_ownership, 'home_ownership', NULL),
               if(o.annual_inc IS DISTINCT FROM n.annual_inc, 'annual_inc', NULL),
               if(o.issue_d IS DISTINCT FROM n.issue_d, 'issue_d', NULL),
               if(o.loan_status IS DISTINCT FROM n.loan_status, 'loan_status', NULL)
           ], lambda name: name IS NOT NULL AND o.id = n.id) AS changed_columns,
           o.loan_status AS old_status, n.loan_status AS new_status,
           coalesce(n.loan_amnt, 0) - coalesce(o.loan_amnt, 0) AS exposure_change
    FROM loans o FULL JOIN ({{merged_loans}}) n USING (id)
)
SELECT * FROM pairs WHERE change_type <> 'updated' OR len(changed_columns) > 0
