"""Column expressions for parsing, exact rounding, display formatting, URLs and statistics."""
