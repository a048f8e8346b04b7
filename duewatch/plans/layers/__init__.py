"""Medallion pipeline: Bronze shipments, Silver features, the Gold training table and decisions."""
