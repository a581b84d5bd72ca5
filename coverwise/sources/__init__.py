"""Reading raw feeds and publishing/reading layer tables."""
