"""Declared schemas and the readers and writers for files, catalog tables,
object stores and databases."""
