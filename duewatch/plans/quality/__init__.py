"""Data quality checks that report issues in the inputs and layers without modifying them."""
