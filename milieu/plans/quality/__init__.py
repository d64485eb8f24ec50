"""Audits of the raw layer, profiles of the clean tables, and verified exports."""
