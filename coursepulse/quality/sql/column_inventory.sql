WITH declared AS (
    SELECT ordinal_position::INT AS position, column_name, data_type
    FROM information_schema.columns
    WHERE table_name = 'user_logs'
), counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM user_logs) ON COLUMNS(*)
    INTO NAME column_name VALUE non_null_count
)
SELECT position, column_name,
       MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'VARCHAR': 'string'}[data_type] AS data_type,
       non_null_count
FROM declared
JOIN counts USING (column_name)
