"""Delivery-risk analytics on Spark: from landed shipment files to decisions and reports."""

__version__ = "0.1.0"
