SELECT CAST(NULL AS VARCHAR) AS id, CAST(NULL AS BIGINT) AS row_count
WHERE false
