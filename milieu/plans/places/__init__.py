"""Mappings between cities, weather places and air stations."""
