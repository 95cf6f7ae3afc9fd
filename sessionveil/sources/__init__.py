"""Readers for the input tables, session exports and the Bronze store."""
