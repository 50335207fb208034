"""Jobs that ingest deliveries and refresh the marts."""
