"""Spark jobs and reports for an online shop's customer, catalog and order data."""

__version__ = "0.1.0"
