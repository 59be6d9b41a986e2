-- uses: converted_cells
SELECT table_name, column_name, cell AS raw_value, target_type, count(*) AS occurrences
FROM converted_cells
WHERE is_lost AND cell IS NOT NULL
GROUP BY ALL
