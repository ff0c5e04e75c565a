SELECT * EXCLUDE (date_column, budget_column, revenue_column) FROM landed
