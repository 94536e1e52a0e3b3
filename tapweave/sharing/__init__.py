"""Feed exports for analysis and testing that preserve ticket linkage."""
