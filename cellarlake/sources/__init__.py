"""Readers and writers: raw feeds, CSV, JDBC and stored tables."""
