SELECT tp.id AS price_id,
       (SELECT COUNT(*) FROM transactions_dimension td
         WHERE td.transaction_createdat_local BETWEEN tp.createdat AND tp.endedat) AS matches
FROM txn_proc_cost_table tp
