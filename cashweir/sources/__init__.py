"""Schema definitions and I/O for files and tables."""
