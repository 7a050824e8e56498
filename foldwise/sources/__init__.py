"""Data I/O: table schemas, train/test pairs, CSV ingestion and persisted results."""
