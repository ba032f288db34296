WITH limits AS (SELECT TIMESTAMP '2024-01-01' AS low, TIMESTAMP '2024-12-31 23:59:59.999999' AS high),
moments AS (
    SELECT transactiontype, low AS moment FROM txn_proc_cost_table, limits
    UNION SELECT transactiontype, createdat FROM txn_proc_cost_table, limits WHERE createdat BETWEEN low AND high
    UNION SELECT transactiontype, endedat + INTERVAL 1 MICROSECOND FROM txn_proc_cost_table, limits WHERE endedat >= low AND endedat < high
),
counted AS (
    SELECT m.transactiontype, m.moment, count(p.id) AS prices
    FROM moments m LEFT JOIN txn_proc_cost_table p
      ON p.transactiontype = m.transactiontype AND p.createdat <= m.moment AND (p.endedat IS NULL OR p.endedat >= m.moment)
    GROUP BY ALL
),
changed AS (
    SELECT * FROM counted QUALIFY prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY transactiontype ORDER BY moment)
),
spans AS (
    SELECT transactiontype, moment AS span_start, prices,
           coalesce(lead(moment) OVER (PARTITION BY transactiontype ORDER BY moment) - INTERVAL 1 MICROSECOND, high) AS span_end
    FROM changed, limits
)
SELECT s.transactiontype, s.span_start, s.span_end, s.prices, count(DISTINCT t.id) AS transactions
FROM spans s LEFT JOIN transactions_dimension t
  ON t.txntype = s.transactiontype AND t.transaction_createdat_local BETWEEN s.span_start AND s.span_end
WHERE s.prices <> 1
GROUP BY ALL
