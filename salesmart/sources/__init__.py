"""Readers for landed tables and inbox files."""
