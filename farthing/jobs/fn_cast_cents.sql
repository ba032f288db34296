SELECT id,
       CAST(ROUND(CAST(interchange_amount AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS interchange_cents,
       CAST(ROUND(CAST(service_fees AS DECIMAL(28, 8)), 2) AS DECIMAL(10, 2)) AS service_cents
FROM transactions_dimension
