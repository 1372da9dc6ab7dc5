"""Readers and writers for files, catalog tables, quarantines, key stores and upsert tables."""
