WITH marked AS (
    SELECT walletdetailsid, id, transaction_createdat_local AS moment,
           coalesce(moment - lag(moment) OVER w >= INTERVAL 30 MINUTE, true) AS opens
    FROM transactions_dimension WHERE walletdetailsid IS NOT NULL
    WINDOW w AS (PARTITION BY walletdetailsid ORDER BY transaction_createdat_local)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY walletdetailsid ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT walletdetailsid, min(moment) AS session_start, max(moment) AS session_end, count(DISTINCT id) AS transactions
FROM numbered GROUP BY walletdetailsid, session
