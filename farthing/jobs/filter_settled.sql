SELECT * FROM transactions_dimension WHERE transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE')
