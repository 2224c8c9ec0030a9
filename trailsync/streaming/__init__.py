"""Structured Streaming replication, live first page, landing and running users."""
