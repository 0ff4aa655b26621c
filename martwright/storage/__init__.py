"""Parquet tables with atomic commits: write to a new folder, then update a manifest to point to it."""
