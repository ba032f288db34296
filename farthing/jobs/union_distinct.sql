SELECT id, originaltransactionid, bankpaymentid, corepayfees, axisfees_aibyte_transform, beneficiaryname,
       lineamount, createdat
FROM bankpaymenttransactions
UNION
SELECT id, originaltransactionid, bankpaymentid, corepayfees, axisfees_aibyte_transform, beneficiaryname,
       lineamount, createdat
FROM bankpaymenttransactions
