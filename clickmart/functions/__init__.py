"""Column expressions shared by the operators: identity, calendar, hashing and statistics."""
