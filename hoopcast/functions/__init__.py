"""Column expressions: cell cleaning and typing, time zones, labels, display formats."""
