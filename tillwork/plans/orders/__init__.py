"""Reports on the order feeds: data quality, prices and promotions."""
