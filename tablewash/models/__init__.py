"""Models trained on a table's valid rows to predict values for its suspect rows."""
