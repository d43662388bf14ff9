"""Readers and writers: CSV deliveries, JSON extracts, snapshots, catalog tables and scratch space."""
