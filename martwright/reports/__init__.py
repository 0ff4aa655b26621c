"""Read-only reports on clients, campaigns, sites and orders."""
