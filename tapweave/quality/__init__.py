"""Data quality checks for ticket linking inputs, and reports on missed links."""
