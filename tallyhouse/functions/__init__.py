"""Column expressions for lenient parsing, sales business rules and exact arithmetic."""
