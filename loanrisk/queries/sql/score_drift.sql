WITH scored AS ({{scored}}),
shares AS (
    SELECT scored_on, band,
           (count(*) FILTER (least(floor(risk_score / 10), 9) = band) + 0.5) / (count(*) + 5)
               AS share
    FROM scored, range(10) bands(band)
    GROUP BY scored_on, band
),
indexes AS (
    SELECT a.scored_on, sum((a.share - b.share) * ln(a.share / b.share)) AS stability_index
    FROM shares a JOIN shares b USING (band)
    WHERE b.scored_on = (SELECT min(scored_on) FROM past_scores)
    GROUP BY a.scored_on
)
SELECT scored_on, count(*) AS loan_count, avg(risk_score) AS avg_risk_score,
       count(*) FILTER (risk_score > 50) AS high_risk_loans, stability_index
FROM scored JOIN indexes USING (scored_on)
GROUP BY scored_on, stability_index
