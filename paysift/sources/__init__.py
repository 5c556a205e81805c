"""Readers: line tables, delivered text files and storage listings."""
