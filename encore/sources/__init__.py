"""Storage I/O for input extracts and job output tables."""
