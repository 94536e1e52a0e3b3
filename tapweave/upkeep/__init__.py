"""Maintenance of the stored feeds: small-file compaction and erasure for data retention."""
