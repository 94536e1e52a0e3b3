"""Writers for partitioned ORC tables and CSV folders."""
