"""Column expressions for parsing timestamps, coordinates and event codes."""
