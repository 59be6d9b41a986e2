-- uses: judged_fact, test_results, fact_quarantine
SELECT *, (failed_tests = 0)::INTEGER AS ok,
       if(failed_tests > 0, 'QA tests failed. See qa.test_results.', NULL) AS message
FROM (
    SELECT 'as_built' AS candidate, (FROM judged_fact SELECT count(*)) AS fact_rows,
           count(*) FILTER (status = 'FAIL') AS failed_tests
    FROM test_results
    UNION ALL
    SELECT 'cleaned', coalesce(max(fact_rows), 0), 0 FROM fact_quarantine WHERE reasons = 'clean'
)
