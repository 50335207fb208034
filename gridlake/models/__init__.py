"""Models of driver, team and tyre performance."""
