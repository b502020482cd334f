"""Readers and writers for tables, file formats, databases and the shared working directory."""
