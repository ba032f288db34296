SELECT id, md5('run-1' || '-' || COALESCE(id, '') || '-' || COALESCE(walletdetailsid, '') || '-'
               || COALESCE(transactionreference, '')) AS surrogate
FROM transactions_dimension
