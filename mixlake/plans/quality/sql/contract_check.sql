WITH rules AS (
    SELECT data_product_name, table_name, 'not_null' AS rule, unnest(rules_field_not_null) AS column_name
    FROM data_contracts
    UNION SELECT data_product_name, table_name, 'email', unnest(rules_field_email) FROM data_contracts
    UNION SELECT data_product_name, table_name, 'dob', unnest(rules_field_dob) FROM data_contracts
    UNION SELECT data_product_name, table_name, freshness, 'file_date' FROM data_contracts
          WHERE freshness IN ('updated_daily', 'updated_monthly')
), facts AS (
    SELECT table_name, column_name, count(*) - count(cell) AS nulls,
           count(*) FILTER (NOT regexp_full_match(cell, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')) AS malformed,
           count(*) FILTER (try_cast(cell AS DATE) > ${report_date}) AS future,
           max(try_cast(cell AS DATE)) AS newest, ${report_date} AS today
    FROM ${bronze_cells}
    GROUP BY table_name, column_name
)
SELECT rules.*,
       CASE WHEN column_type IS NULL THEN NULL
            WHEN rule = 'not_null' THEN ifnull(nulls, 0)
            WHEN rule = 'email' THEN ifnull(malformed, 0)
            WHEN rule = 'dob' THEN if(column_type IN ('DATE', 'TIMESTAMP'), ifnull(future, 0), NULL)
            WHEN rule = 'updated_daily' THEN if(newest >= today - 1, 0, 1)
            ELSE if(newest >= today - INTERVAL 1 MONTH, 0, 1) END AS violations,
       (violations = 0) IS TRUE AS passed
FROM rules
LEFT JOIN ${bronze_columns} USING (table_name, column_name)
LEFT JOIN facts USING (table_name, column_name)
WHERE column_name IS NOT NULL
