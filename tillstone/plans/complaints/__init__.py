"""The complaints table and reports on products, issues and companies."""
