"""Shoptrail: an e-commerce clickstream pipeline, from raw daily files to warehouse analytics."""

__version__ = "0.1.0"
