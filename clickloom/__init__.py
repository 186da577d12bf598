"""Spark jobs that compute activity features and item recommendations from e-commerce events."""

__version__ = "0.2.0"
