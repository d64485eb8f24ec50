"""Ingestion from the portal catalogue into the water table, and reports on water samples."""
