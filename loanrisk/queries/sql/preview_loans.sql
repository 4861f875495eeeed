{{shown_loans}} ORDER BY id LIMIT 100
