"""Table-level plans: the bronze, silver and gold layers and the reports."""
