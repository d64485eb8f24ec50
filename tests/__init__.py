"""Tests for the milieu package."""
