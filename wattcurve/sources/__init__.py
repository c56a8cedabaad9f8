"""I/O layer: input tables, outputs, persisted tables and external services."""
