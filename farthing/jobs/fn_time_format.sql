SELECT id, strftime(transaction_createdat_local, '%H:%M:00') AS created_minute,
       strftime(transaction_createdat_local, '%H:%M:%S') AS created_time
FROM transactions_dimension
