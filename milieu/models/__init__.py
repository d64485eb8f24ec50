"""Typed table models for each pipeline, defined as DataFrame-to-DataFrame transformations."""
