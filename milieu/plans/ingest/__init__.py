"""Feed polling, response ingestion and monitoring."""
