"""Reports on the sales star schema: regions and customers."""
