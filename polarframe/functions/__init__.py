"""Column expressions: value rules, granule names and geometry."""
