SELECT stored.grade AS from_grade, merged.grade AS to_grade, merged.id IS NULL AS deleted,
       count(*) AS loan_count, sum(stored.loan_amnt) AS starting_exposure,
       count(*) / sum(count(*)) OVER (PARTITION BY stored.grade) AS share
FROM loans stored LEFT JOIN ({{merged_loans}}) merged ON stored.id = merged.id
GROUP BY stored.grade, merged.grade, deleted
