"""Data mart definitions and refresh logic."""
