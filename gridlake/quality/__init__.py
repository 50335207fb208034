"""Data quality checks on deliveries and the tables loaded from them."""
