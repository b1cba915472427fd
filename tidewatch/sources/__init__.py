"""Readers and writers: landed feeds, catalog tables, JDBC, documents."""
