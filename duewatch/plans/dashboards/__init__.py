"""Dashboard and stakeholder queries over the current decisions."""
