SELECT id, COALESCE(interchange_amount, 0) AS interchange_or_zero, COALESCE(service_fees, 0) AS service_fees_or_zero,
       COALESCE(walletdetailsid, '') AS wallet_or_empty
FROM transactions_dimension
