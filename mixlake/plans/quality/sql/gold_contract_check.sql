WITH monthly AS MATERIALIZED ${demand_monthly},
quarterly AS MATERIALIZED ${demand_quarterly},
punctuality AS MATERIALIZED ${customer_punctuality},
rules AS (
    FROM (
        SELECT data_product_name, table_name, 'not_null' AS rule, unnest(rules_field_not_null) AS column_name
        FROM gold_contracts
        UNION SELECT data_product_name, table_name, 'email', unnest(rules_field_email) FROM gold_contracts
        UNION SELECT data_product_name, table_name, 'dob', unnest(rules_field_dob) FROM gold_contracts
    ) WHERE column_name IS NOT NULL
    UNION SELECT data_product_name, table_name, freshness, freshness_column FROM gold_contracts
          WHERE freshness IN ('updated_daily', 'updated_monthly')
), sizes AS (
    SELECT 'demand_monthly' AS table_name, count(*) AS table_rows FROM monthly
    UNION ALL SELECT 'demand_quarterly', count(*) FROM quarterly
    UNION ALL SELECT 'customer_punctuality', count(*) FROM punctuality
), cells AS (
    SELECT 'demand_monthly' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM monthly) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'demand_quarterly', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM quarterly) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_punctuality', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM punctuality) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), facts AS (
    SELECT table_name, column_name, cell[1] IN ('DATE', 'TIMESTAMP') AS is_dated, count(*) - count(cell[2]) AS nulls,
           count(*) FILTER (NOT regexp_full_match(cell[2], '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')) AS malformed,
           count(*) FILTER (try_cast(cell[2] AS DATE) > '2024-07-02') AS future,
           max(try_cast(cell[2] AS DATE)) AS newest
    FROM cells
    GROUP BY ALL
)
SELECT rules.*, table_rows,
       CASE WHEN rule = 'not_null' THEN nulls
            WHEN rule = 'email' THEN malformed
            WHEN is_dated IS NOT TRUE THEN NULL
            WHEN rule = 'dob' THEN future
            ELSE if(newest >= if(rule = 'updated_daily', DATE '2024-07-01', DATE '2024-06-02'), 0, 1) END AS violations,
       (violations = 0) IS TRUE AS passed
FROM rules
LEFT JOIN sizes USING (table_name)
LEFT JOIN facts USING (table_name, column_name)
