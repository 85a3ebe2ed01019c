"""Column expressions: channel rules, customer keys, dates and path transforms."""
