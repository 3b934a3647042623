"""Table schemas, readers, ingestion and physical layouts."""
