WITH payments AS (
    SELECT DISTINCT id AS txn_key, walletdetailsid, transaction_createdat_local,
           round(txn_amount::DECIMAL(28, 8), 2)::DECIMAL(18, 2) AS amount
    FROM transactions_dimension
    WHERE transactionstatus IN ('TransactionStatus_POSTED', 'TransactionStatus_PENDING_ADVICE')
      AND walletdetailsid IS NOT NULL AND txn_amount IS NOT NULL
),
summed AS (
    SELECT *, sum(amount) OVER (PARTITION BY walletdetailsid, transaction_createdat_local::DATE
                                ORDER BY transaction_createdat_local, txn_key, amount ROWS UNBOUNDED PRECEDING)::DECIMAL(28, 2) AS running_total
    FROM payments
),
versioned AS (
    SELECT s.*, w.profileid, w.partnerid
    FROM summed s JOIN wallets_dimension w ON w.walletid = s.walletdetailsid AND w.valid_from <= s.transaction_createdat_local
    QUALIFY row_number() OVER (PARTITION BY txn_key, walletdetailsid, transaction_createdat_local, amount
                               ORDER BY w.valid_from DESC, w.id DESC) = 1
)
SELECT v.txn_key, v.walletdetailsid, v.transaction_createdat_local, v.amount, v.running_total, min(p.daily_limit) AS daily_limit
FROM versioned v JOIN profiles_dimension p ON p.walletprofileid = v.profileid AND p.partnerid = v.partnerid AND p.currentflag
GROUP BY ALL HAVING v.running_total::DOUBLE > min(p.daily_limit)
