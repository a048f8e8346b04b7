"""Data sources and sinks: input tables, the warehouse and shared scratch storage."""
