"""Column expressions for string parsing, the city grid, event classes and statistics."""
