SELECT id, interchange_amount + service_fees AS fee_sum, service_fees / 2 AS half_service,
       txn_amount - service_fees AS net
FROM transactions_dimension
