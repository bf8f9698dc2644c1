"""Models trained on order lines and the change log."""
