-- uses: test_results
SELECT *,
       (row_number() OVER (ORDER BY failing_rows > 0, -failing_rows, test_name))::INTEGER
           AS report_order
FROM test_results
