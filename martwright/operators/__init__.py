"""Relational operators that Spark lacks, or whose built-in versions fail on large or skewed data."""
