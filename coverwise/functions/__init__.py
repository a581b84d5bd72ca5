"""Column-level functions: tolerant parsing, text keys and business bands."""
