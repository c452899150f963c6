"""Column expressions for the stock system's row-level business rules."""
