"""Scheduled jobs: link runs that write the relation table, and the CSV preview."""
