-- uses: staged_cells
-- The cells that typing converts, and whether each comes out null.
SELECT *,
       CASE target_type
           WHEN 'timestamp' THEN as_time(cell) IS NULL
           WHEN 'double' THEN as_double(cell) IS NULL
           ELSE as_integer(cell) IS NULL
       END AS is_lost
FROM (
    SELECT *,
           CASE WHEN column_name ~ '.*_(timestamp|at|date)' THEN 'timestamp'
                WHEN column_name ~ 'price|.*_(value|lat|lng)' THEN 'double'
                WHEN column_name ~ '.*_(installments|score|lenght|qty|g|cm)' THEN 'integer'
           END AS target_type
    FROM staged_cells
)
WHERE target_type IS NOT NULL
