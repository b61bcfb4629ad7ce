"""Readers and writers for course tables and files."""
