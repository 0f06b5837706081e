"""Readers for tables, files, databases, HTTP services and streams. None of them infers a schema from text."""
