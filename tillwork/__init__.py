"""Batch and streaming analytics for an online shop, written as PySpark jobs."""
