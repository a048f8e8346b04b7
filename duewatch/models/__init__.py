"""Training, persistence, scoring and run logging for Spark ML shipment delay models."""
