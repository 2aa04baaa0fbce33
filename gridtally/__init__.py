"""Half-hourly electricity settlement analytics on Spark."""

__version__ = "0.1.0"
