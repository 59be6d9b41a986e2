"""Sales by product, basket, payment and period."""
