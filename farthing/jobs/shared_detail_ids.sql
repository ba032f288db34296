SELECT txndetailsid, COUNT(DISTINCT id) AS transactions, COUNT(*) AS source_rows
FROM transactions_dimension
GROUP BY txndetailsid
HAVING COUNT(DISTINCT id) > 1
