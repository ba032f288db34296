SELECT * FROM transactions_dimension WHERE loaddate > TIMESTAMP '2024-07-01 03:00:00'
