"""Readers for tables, files and fetched documents, and writers for job results."""
