SELECT bankpaymentid, CAST(discount AS DOUBLE) AS discount, CAST(vat AS DOUBLE) AS vat,
       CAST(fees_aibyte_transform AS DOUBLE) AS fees
FROM bankpayments
