"""Data quality checks on staged data before loading, and on the warehouse afterwards."""
