"""Reports and extracts built from the marts."""
