"""Ingestion of untyped files and late-arriving corrections into typed, partitioned tables."""
