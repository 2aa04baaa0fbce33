"""Schemas and I/O for raw tables, landed responses and stored tables."""
