SELECT id, CASE WHEN json_valid(clientdetails) THEN json_extract_string(clientdetails, '$.clientId') END AS client_ref
FROM transactions_dimension
