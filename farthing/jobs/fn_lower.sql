SELECT id, lower(interchangeaction) AS action_lower FROM transactions_dimension
