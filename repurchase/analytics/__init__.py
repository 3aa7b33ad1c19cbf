"""Reports on customers, revenue, products and baskets."""
