"""Machine learning jobs for the shop's data."""
