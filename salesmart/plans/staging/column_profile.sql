-- uses: staged_cells
SELECT table_name, column_name, count(*) AS total_rows,
       count(*) - count(cell) AS null_values,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_values,
       count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY occurrences DESC, cell) AS top_value,
       max(occurrences) AS top_count
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS occurrences
      FROM staged_cells)
GROUP BY ALL
