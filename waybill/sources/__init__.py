"""Data sources and sinks: table definitions, readers and the warehouse."""
