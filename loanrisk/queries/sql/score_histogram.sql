SELECT bin::INT AS bin, (2 * (bin - 1))::DOUBLE AS bin_start, (2 * bin)::DOUBLE AS bin_end,
       count(score_id) AS loan_count
FROM range(1, 51) bins(bin)
LEFT JOIN ({{scored}}) ON bin = least(floor(risk_score / 2) + 1, 50)
GROUP BY bins.bin
