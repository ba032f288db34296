SELECT td.*,
       CAST(0 AS DOUBLE) AS meeza_processing_fees, CAST(0 AS DOUBLE) AS corepay_fees,
       CAST(0 AS DOUBLE) AS total_fees_cost_before_vat, CAST(0 AS DOUBLE) AS total_fees_cost_after_vat,
       CAST(0 AS DOUBLE) AS employee_discount, CAST(0 AS DOUBLE) AS transaction_discount,
       CAST(0 AS DOUBLE) AS discount, CAST(NULL AS VARCHAR) AS entity, CAST(NULL AS VARCHAR) AS protocol,
       CAST(0 AS DOUBLE) AS price, CAST(0 AS DOUBLE) AS total_cost_before_vat, CAST(0 AS DOUBLE) AS total_cost_after_vat
FROM transactions_dimension td
