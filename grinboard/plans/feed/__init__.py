"""Raw feed ingestion and health monitoring."""
