WITH outcomes AS (
    SELECT {{risky}}::INT AS actual, (default_probability > 0.5)::INT AS predicted FROM past_scores
),
counts AS (
    SELECT class,
           (SELECT count(*) FROM outcomes WHERE actual = class AND predicted = class) AS hits,
           (SELECT count(*) FROM outcomes WHERE predicted = class) AS flagged,
           (SELECT count(*) FROM outcomes WHERE actual = class) AS support
    FROM (VALUES (0), (1)) classes(class)
),
classes AS (
    SELECT class::VARCHAR AS report_row,
           coalesce(hits / nullif(flagged, 0), 0) AS "precision",
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           support
    FROM counts
),
report AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', sum("precision" * support) / greatest(sum(support), 1),
           sum(recall * support) / greatest(sum(support), 1),
           sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM classes
)
SELECT *, (SELECT coalesce(avg((actual = predicted)::INT), 0) FROM outcomes) AS accuracy FROM report
