"""Readers: landed tables, configuration tables and streams."""
