"""Reports on products, categories and stock."""
