"""Incremental maintenance of warehouse tables without full rebuilds."""
