"""General DataFrame operators that know nothing about insurance."""
