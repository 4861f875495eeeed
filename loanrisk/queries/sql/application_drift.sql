WITH sides AS (
    SELECT true AS is_loan, {{features}} FROM ({{examples}})
    UNION ALL
    SELECT false, {{features}} FROM ({{valid_requests}})
),
measures(feature) AS (VALUES ('loan_amnt'), ('int_rate'), ('installment'), ('annual_inc')),
numbers AS (
    SELECT is_loan, feature, value
    FROM sides UNPIVOT (value FOR feature IN (loan_amnt, int_rate, installment, annual_inc))
),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM numbers WHERE is_loan GROUP BY feature
),
cuts AS (
    SELECT feature,
           list_distinct(list_transform(range(1, 10),
               lambda k: sorted[(len(sorted) * k + 9) // 10])) AS cuts
    FROM measures LEFT JOIN sorted USING (feature)
),
binned AS (
    SELECT feature, len(list_filter(cuts, lambda cut: cut < value))::VARCHAR AS bin, is_loan
    FROM numbers JOIN cuts USING (feature)
    UNION ALL
    SELECT feature, unnest(range(len(cuts) + 1))::VARCHAR, NULL FROM cuts
    UNION ALL
    SELECT feature, value, is_loan
    FROM sides UNPIVOT (value FOR feature IN (grade, home_ownership, term))
),
counts AS (
    SELECT feature, count(*) FILTER (is_loan) AS loans, count(*) FILTER (NOT is_loan) AS requests
    FROM binned
    GROUP BY feature, bin
),
shares AS (
    SELECT feature,
           (loans + 0.5) / (sum(loans) OVER own + count(*) OVER own / 2) AS a,
           (requests + 0.5) / (sum(requests) OVER own + count(*) OVER own / 2) AS b
    FROM counts
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, count(a)::INT AS bins, coalesce(sum((a - b) * ln(a / b)), 0) AS stability_index
FROM (FROM measures UNION ALL VALUES ('grade'), ('home_ownership'), ('term'))
LEFT JOIN shares USING (feature)
GROUP BY feature
