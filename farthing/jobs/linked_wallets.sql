WITH RECURSIVE shared AS (
    SELECT walletid AS wallet, 'number ' || walletnumber AS tie FROM wallets_dimension WHERE walletid IS NOT NULL AND walletnumber IS NOT NULL
    UNION SELECT walletdetailsid, 'detail ' || txndetailsid FROM transactions_dimension WHERE walletdetailsid IS NOT NULL AND txndetailsid IS NOT NULL
),
links AS (SELECT DISTINCT a.wallet AS a, b.wallet AS b FROM shared a JOIN shared b USING (tie) WHERE a.wallet <> b.wallet),
reached AS (SELECT a AS wallet, a AS other FROM links UNION SELECT r.wallet, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT wallet AS walletid, min(other) AS group_id, count(*) AS group_wallets FROM reached GROUP BY wallet
