"""Readers and writers: input tables, landed files, feed documents, stored tables and the report document."""
