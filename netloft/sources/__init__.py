"""Readers and writers: file formats, table layouts and database connections."""
