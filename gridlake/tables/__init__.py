"""Table storage: databases, incrementally maintained Parquet tables and the run log."""
