-- uses: staged_cells
SELECT DISTINCT table_name, count(*) AS row_count FROM staged_cells GROUP BY table_name, column_name
