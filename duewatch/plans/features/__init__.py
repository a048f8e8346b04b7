"""Features derived from shipment history, and descriptions of the features in use."""
