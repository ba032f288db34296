SELECT id, CAST(ROUND(CAST(txn_amount AS DECIMAL(28, 8)), 2) AS DECIMAL(18, 2)) AS amount_cents
FROM transactions_dimension
