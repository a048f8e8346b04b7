"""Shared column expressions that give each of the library's terms a single definition."""
