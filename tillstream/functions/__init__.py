"""Column expressions for timestamps, identifiers, numbers and sales measures."""
