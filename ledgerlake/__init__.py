"""Medallion batch and streaming jobs for a retail bank and its rewards shop, on plain Spark."""

__version__ = "0.1.0"
