WITH {{judged_uploads}}
SELECT upload_id, verdict = 'accepted' AS accepted,
       count(line_id) AS loans_loaded,
       coalesce(sum(loan_amnt), 0) AS total_exposure
FROM verdicts LEFT JOIN loaded USING (upload_id)
GROUP BY upload_id, verdict
