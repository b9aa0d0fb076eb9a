"""Readers of the raw shop tables, ingest to typed tables, and writers."""
