"""Readers and writers for external data sources and storage."""
