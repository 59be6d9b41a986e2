-- uses: judged_fact
SELECT review_score_avg, count(*) AS fact_rows FROM judged_fact WHERE review_range GROUP BY ALL
