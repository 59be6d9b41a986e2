-- uses: converted_cells
SELECT table_name,
       replace(regexp_replace(column_name, '_(timestamp|at|date)$', '_ts'), 'lenght', 'length')
           AS column_name,
       count(*) AS total_rows,
       count(*) FILTER (is_lost) AS null_values,
       count(cell) FILTER (is_lost) AS failed_values
FROM converted_cells
GROUP BY 1, 2
