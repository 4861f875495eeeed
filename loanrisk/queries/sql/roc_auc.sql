-- The rank-sum form of the area under the curve, with tied rows sharing their mean rank.
WITH outcomes AS (
    SELECT unnest([scored_on, NULL]) AS run, default_probability AS p, {{risky}} AS risky
    FROM past_scores
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY run ORDER BY p) + (count(*) OVER (PARTITION BY run, p) - 1) / 2
               AS mean_rank
    FROM outcomes
)
SELECT run AS scored_on, count(*) FILTER (risky) AS risky_loans,
       count(*) FILTER (NOT risky) AS other_loans,
       (sum(mean_rank) FILTER (risky) - risky_loans * (risky_loans + 1) / 2)
           / nullif(risky_loans * other_loans, 0) AS roc_auc
FROM (SELECT * FROM ranked UNION ALL BY NAME SELECT NULL::DATE AS run)
GROUP BY run
