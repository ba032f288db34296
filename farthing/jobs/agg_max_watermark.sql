SELECT COALESCE(MAX(loaddate), TIMESTAMP '1900-01-01 00:00:00') AS watermark FROM transactions_dimension
