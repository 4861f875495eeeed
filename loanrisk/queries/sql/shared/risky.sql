coalesce(loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)', 'Late (16-30 days)'),
         false)
