SELECT id AS txn_key, COUNT(*) AS late_rows,
       MAX(date_diff('microsecond', transaction_modifiedat_local, loaddate)) / 3600000000.0 AS max_delay_hours
FROM transactions_dimension
WHERE date_diff('microsecond', transaction_modifiedat_local, loaddate) > 86400000000
GROUP BY id
