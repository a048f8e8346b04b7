"""Training, evaluation and tuning of the delivery delay models."""
