SELECT * FROM transactions_dimension WHERE isreversedflag = false
