SELECT DISTINCT default_probability AS threshold,
       count(*) FILTER (risky) OVER flagged AS true_positives,
       count(*) FILTER (NOT risky) OVER flagged AS false_positives,
       true_positives / nullif(count(*) FILTER (risky) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (NOT risky) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS "precision"
FROM ({{scored}})
WINDOW flagged AS (ORDER BY default_probability DESC)
