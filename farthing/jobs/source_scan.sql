SELECT id, txndetailsid, transactionreference, walletdetailsid, clientdetails, txntype, transactionstatus,
       transactiondomain, interchangeaction, interchange_amount, service_fees, hasservicefees, isreversedflag,
       txn_amount, narration, transaction_createdat_local, transaction_modifiedat_local,
       transaction_commitat_local, loaddate
FROM transactions_dimension
