SELECT id,
       CASE WHEN lower(interchangeaction) = 'debit' THEN 'debit'
            WHEN lower(interchangeaction) = 'credit' THEN 'credit'
            ELSE 'other' END AS direction,
       CASE WHEN lower(interchangeaction) = 'credit' AND transactiondomain = 'TransactionDomains_OFF_US'
            THEN true ELSE false END AS off_us_credit
FROM transactions_dimension
