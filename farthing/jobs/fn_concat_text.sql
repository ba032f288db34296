SELECT id, id || '-' || COALESCE(walletdetailsid, '') || '-' || COALESCE(transactionreference, '') AS key_text
FROM transactions_dimension
