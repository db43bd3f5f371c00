SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       if(column_type = 'VARCHAR', count(*) FILTER (cell <> trim(cell, ' ')), NULL) AS padded_count,
       count(DISTINCT cell) AS distinct_values
FROM ${bronze_cells}
JOIN ${bronze_columns} USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
