"""End-to-end jobs that serve as entry points for a scheduler."""
