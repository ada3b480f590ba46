"""Data quality rules, row-level validation and reporting."""
