SELECT 'wallets_dimension' AS dimension, walletid AS natural_key, COUNT(*) AS current_versions
FROM wallets_dimension WHERE currentflag = true GROUP BY walletid HAVING COUNT(*) > 1
UNION ALL
SELECT 'clients_dimension', clientid, COUNT(*)
FROM clients_dimension WHERE currentflag = true GROUP BY clientid HAVING COUNT(*) > 1
UNION ALL
SELECT 'profiles_dimension', walletprofileid || '|' || partnerid, COUNT(*)
FROM profiles_dimension WHERE currentflag = true GROUP BY walletprofileid, partnerid HAVING COUNT(*) > 1
UNION ALL
SELECT 'employees_dimension', employee_mobile, COUNT(*)
FROM employees_dimension WHERE currentflag = true GROUP BY employee_mobile HAVING COUNT(*) > 1
