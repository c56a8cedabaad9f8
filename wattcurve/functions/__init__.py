"""Column expressions: time arithmetic, calendar, number grounding, signals and JSON."""
