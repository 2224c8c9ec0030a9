"""Audit-log analytics and replication on Spark.

Reads a database's audit trail and the raw records holding each event's SQL
text, lists events newest first, cleans their text, and keeps replica tables
current in batch or with Structured Streaming.
"""
