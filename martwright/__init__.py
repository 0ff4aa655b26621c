"""A marketing agency's data warehouse, built as Spark jobs.

Incoming CSV files are staged as strings, merged into two dimensions and two fact tables, and aggregated into daily and
monthly marts. See the README for an overview. `martwright.plans` contains the jobs that orchestrate these steps, and
`martwright.cli` runs them from a shell or a scheduler.
"""
