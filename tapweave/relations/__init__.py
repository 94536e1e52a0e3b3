"""Maintenance of the relation table and its derived tables and exports."""
