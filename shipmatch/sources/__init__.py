"""Readers and writers: input tables, the import folder, the order database, logs, reports and stored tables."""
