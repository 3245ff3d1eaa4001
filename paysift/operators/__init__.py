"""Table-to-table transforms built from DataFrame operations."""
