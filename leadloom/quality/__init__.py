"""Data quality checks that validate the warehouse and gate releases."""
