SELECT id, CAST(transaction_createdat_local AS DATE) AS created_date,
       CAST(transaction_modifiedat_local AS DATE) AS modified_date,
       CAST(transaction_commitat_local AS DATE) AS commit_date
FROM transactions_dimension
