"""The bronze, silver and gold layers of the order-line table."""
