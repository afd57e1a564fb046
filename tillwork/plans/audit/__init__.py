"""Data quality reports on the input tables."""
