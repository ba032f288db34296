SELECT * FROM transactions_dimension
WHERE txntype IN ('TransactionTypes_RECEIVE_P2P', 'TransactionTypes_ATM_CASH_OUT', 'TransactionTypes_ATM_CASH_IN',
                  'TransactionTypes_RECEIVE_AGENT_CASH_IN', 'TransactionTypes_RECEIVE_DEPOSIT',
                  'TransactionTypes_RECEIVE_EXPAYNET', 'TransactionTypes_BILL_PAYMENT', 'TransactionTypes_TOP_UP',
                  'TransactionTypes_SEND_BANK_PAYMENT', 'TransactionTypes_SEND_SME_DEPOSIT',
                  'TransactionTypes_SEND_SME_PAYROLL_DEPOSIT', 'TransactionTypes_SEND_SME_SUBSCRIPTION_PAYMENT',
                  'TransactionTypes_SEND_P2P', 'TransactionTypes_ATM_CASH_OUT_REVERSAL',
                  'TransactionTypes_ATM_CASH_IN_REVERSAL', 'TransactionTypes_CREATE_VCN_FEES',
                  'TransactionTypes_SEND_REDEEM_SME_INADVANCE_DEPOSIT')
