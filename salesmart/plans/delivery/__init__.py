"""Geography, delivery time and seller performance reports."""
