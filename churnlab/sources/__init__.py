"""Readers and writers: stored tables, warehouse queries and broker topics."""
