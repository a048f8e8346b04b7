"""Production model monitoring: ranking performance, threshold analysis and drift detection."""
